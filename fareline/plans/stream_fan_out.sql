-- The topic output of the fan-out: the enriched records once per seq.
SELECT DISTINCT seq, ts, key, value FROM enriched_topic
