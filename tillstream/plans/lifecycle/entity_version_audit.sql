-- Orders with gaps or conflicts among their versions.
SELECT order_id, max(entity_version) AS latest_version, count(*) AS version_count,
    greatest(latest_version, 0) - count(*) FILTER (entity_version >= 1) AS missing_count,
    count(*) FILTER (contents > 1) AS conflict_count
FROM (
    SELECT order_id, entity_version,
        count(DISTINCT (customer_id, quantity, price, status)) AS contents
    FROM avro_entities
    GROUP BY ALL
)
GROUP BY order_id
HAVING missing_count > 0 OR conflict_count > 0
