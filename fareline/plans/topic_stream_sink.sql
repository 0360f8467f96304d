-- The enriched topic written once per seq.
SELECT DISTINCT seq, ts, key, value FROM enriched_topic
