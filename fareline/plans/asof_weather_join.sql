-- Each keyed ride with the weather record of its key having the greatest (ts, seq) at or
-- before the ride's time; rides without one, or whose record is a deletion, give no row.
WITH ride AS (
  SELECT DISTINCT seq, key, ts, value AS ride_value FROM ride_topic
  WHERE key IS NOT NULL AND value IS NOT NULL
), weather AS (
  SELECT key, ts, max(seq) AS seq, arg_max({'v': value}, seq).v AS value
  FROM (SELECT DISTINCT seq, key, ts, value FROM weather_topic WHERE key IS NOT NULL)
  GROUP BY key, ts
)
SELECT r.seq, r.key, r.ts, r.ride_value, w.seq AS weather_seq, w.ts AS weather_ts, w.value AS weather_value
FROM ride r ASOF JOIN weather w ON r.key = w.key AND r.ts >= w.ts
WHERE w.value IS NOT NULL
