-- The answers to calls about the JSON feed.
SELECT * EXCLUDE (feed) FROM call_comparisons WHERE feed = 'json'
