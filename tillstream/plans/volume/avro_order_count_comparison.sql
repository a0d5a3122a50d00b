-- The answers to calls about the Avro feed.
SELECT * EXCLUDE (feed) FROM call_comparisons WHERE feed = 'avro'
