-- Per key, how old the joined weather was at ride time, in seconds.
WITH ride AS (
  SELECT DISTINCT seq, key, ts FROM ride_topic WHERE key IS NOT NULL AND value IS NOT NULL
), weather AS (
  SELECT key, ts, max(seq) AS seq, arg_max({'v': value}, seq).v AS value
  FROM (SELECT DISTINCT seq, key, ts, value FROM weather_topic WHERE key IS NOT NULL)
  GROUP BY key, ts
), pairs AS (
  SELECT r.key, (epoch_us(r.ts) - epoch_us(w.ts)) / 1e6 AS age
  FROM ride r ASOF JOIN weather w ON r.key = w.key AND r.ts >= w.ts
  WHERE w.value IS NOT NULL
)
SELECT key, count(*) AS rides, avg(age) AS mean_age_s, max(age) AS max_age_s,
       count(*) FILTER (WHERE age > 3600) AS stale_rides
FROM pairs GROUP BY key
