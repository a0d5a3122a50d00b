-- The top-level fields of those objects and of the images in change records; the last value counts.
WITH objects AS (
    SELECT text, '$' AS part, document FROM json_documents
    UNION ALL
    SELECT text, image.key, image.value::VARCHAR
    FROM json_documents, json_each(document) AS image
    WHERE image.key IN ('before', 'after') AND image.type = 'OBJECT'
)
SELECT text, part, member.key AS name, member.type AS kind, member.value ->> '$' AS value
FROM objects, json_each(document) AS member
QUALIFY row_number() OVER (PARTITION BY text, part, member.key ORDER BY member.id DESC) = 1
