-- Enriched records: every ride re-keyed to NY takes the NY weather with the greatest
-- (ts, seq) at or before its time; the ride text without its id, then the weather text.
WITH ride AS (
  SELECT DISTINCT seq, ts, value AS ride_value FROM ride_topic WHERE value IS NOT NULL
), weather AS (
  SELECT ts, max(seq) AS seq, arg_max({'v': value}, seq).v AS value
  FROM (SELECT DISTINCT seq, ts, value FROM weather_topic WHERE key = 'NY')
  GROUP BY ts
), joined AS (
  SELECT r.seq, r.ts, r.ride_value, w.seq AS weather_seq, w.value AS weather_value,
         CASE WHEN r.ride_value LIKE '%|%' AND regexp_replace(r.ride_value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(r.ride_value, '\|+$', ''), '|') END AS f
  FROM ride r ASOF JOIN weather w ON r.ts >= w.ts
  WHERE w.value IS NOT NULL
)
SELECT seq, ts, 'NY' AS key, array_to_string(f[2:999], '|') || weather_value AS value, weather_seq FROM joined
