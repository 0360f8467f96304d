-- The enriched topic passed on unchanged.
SELECT seq, partition, ts, key, value FROM enriched_topic
