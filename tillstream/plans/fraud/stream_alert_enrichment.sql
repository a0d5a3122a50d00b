-- Each alert record with the latest record of its order around it.
SELECT alert.partition_no, alert.record_offset, alert.order_id, alert.severity,
    alert.event_time AS alert_time, placed.event_time AS order_time, placed.quantity, placed.price
FROM typed_records AS alert
LEFT JOIN typed_records AS placed
    ON placed.record_type = 'order' AND placed.order_id = alert.order_id
    AND placed.event_time BETWEEN alert.event_time - INTERVAL 1 HOUR
        AND alert.event_time + INTERVAL 1 MINUTE
WHERE alert.record_type = 'alert'
QUALIFY row_number() OVER (
    PARTITION BY alert.partition_no, alert.record_offset
    ORDER BY placed.event_time DESC, placed.partition_no DESC, placed.record_offset DESC
) = 1
