-- Rides whose right weather arrived after them, with the corrected enriched record.
WITH ride AS (
  SELECT *, max(ts) OVER (PARTITION BY partition ORDER BY seq) AS arrival FROM (SELECT DISTINCT * FROM ride_topic)
), observed AS (
  SELECT *, max(ts) OVER (PARTITION BY partition ORDER BY seq) AS arrival FROM (SELECT DISTINCT * FROM weather_topic)
), weather AS (
  SELECT key, ts, max(seq) AS seq, arg_max({'value': value, 'arrival': arrival}, seq) AS w
  FROM observed WHERE key IS NOT NULL GROUP BY key, ts
), late AS (
  SELECT r.seq, r.key, r.ts, w.seq AS weather_seq, w.w.value AS weather_value,
         CASE WHEN r.value LIKE '%|%' AND regexp_replace(r.value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(r.value, '\|+$', ''), '|') END AS f
  FROM ride r ASOF JOIN weather w ON r.key = w.key AND r.ts >= w.ts
  WHERE r.value IS NOT NULL AND w.w.arrival > r.arrival
)
SELECT seq, key, ts, weather_seq, array_to_string(f[2:999], '|') || weather_value AS value FROM late
