-- Per city: usable weather records, first and last time, and the longest gap in seconds
-- between consecutive record times.
WITH w AS (
  SELECT DISTINCT seq, key, ts FROM weather_topic
  WHERE key IS NOT NULL
    AND regexp_full_match(value, '\|\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*\|\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*\|\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*\|*')
), t AS (
  SELECT DISTINCT key, ts FROM w
), g AS (
  SELECT key, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY key ORDER BY ts))) / 1e6 AS gap FROM t
)
SELECT c.key, c.records, c.first_ts, c.last_ts, coalesce(m.max_gap_s, 0.0) AS max_gap_s
FROM (SELECT key, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts FROM w GROUP BY key) c
JOIN (SELECT key, max(gap) AS max_gap_s FROM g GROUP BY key) m USING (key)
