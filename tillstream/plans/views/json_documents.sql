-- Every JSON text of the inputs that is one strict object. Prices are quoted to keep their digits.
WITH texts AS (
    SELECT try(decode(record_value)) AS text FROM json_topic
    UNION SELECT try(decode(record_value)) FROM mixed_topic
    UNION SELECT request_body FROM json_requests
    UNION SELECT record_value FROM change_topic
)
SELECT text, regexp_replace(text, '("price"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g') AS document
FROM texts
WHERE json_valid(text)
    AND regexp_matches(text, '^\s*\{')
    AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'),
        '(?i),\s*[\]}]|nan|inf')
