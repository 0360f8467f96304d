-- The stored current-weather table after merging every batch of the changelog: the same
-- as compacting the whole log, greatest seq per key, deletions removed.
SELECT key, seq, ts, value FROM (
  SELECT key, max(seq) AS seq, arg_max(ts, seq) AS ts, arg_max({'v': value}, seq).v AS value
  FROM weather_topic WHERE key IS NOT NULL GROUP BY key
) WHERE value IS NOT NULL
