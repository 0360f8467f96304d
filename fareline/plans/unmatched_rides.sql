-- Rides with a value that the weather join drops, with the reason.
WITH ride AS (
  SELECT DISTINCT seq, key, ts FROM ride_topic WHERE value IS NOT NULL
), weather AS (
  SELECT key, ts, max(seq) AS seq, arg_max({'v': value}, seq).v AS value
  FROM (SELECT DISTINCT seq, key, ts, value FROM weather_topic WHERE key IS NOT NULL)
  GROUP BY key, ts
), joined AS (
  SELECT r.seq, r.key, r.ts, w.seq AS wseq, w.value AS wvalue
  FROM ride r ASOF LEFT JOIN weather w ON r.key = w.key AND r.ts >= w.ts
  WHERE r.key IS NOT NULL
)
SELECT seq, key, ts, CASE WHEN wseq IS NULL THEN 'no_weather' ELSE 'deleted' END AS reason
FROM joined WHERE wseq IS NULL OR wvalue IS NULL
UNION ALL
SELECT seq, key, ts, 'no_key' AS reason FROM ride WHERE key IS NULL
