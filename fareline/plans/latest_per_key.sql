-- The weather changelog compacted: per key the greatest seq wins; a null value deletes.
SELECT key, seq, ts, value FROM (
  SELECT key, max(seq) AS seq, arg_max(ts, seq) AS ts, arg_max({'v': value}, seq).v AS value
  FROM weather_topic WHERE key IS NOT NULL GROUP BY key
) WHERE value IS NOT NULL
