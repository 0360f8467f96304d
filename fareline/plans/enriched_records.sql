-- Joined rides as enriched text: the ride text without its first field (trailing empty
-- fields removed, fields 2-999) followed directly by the weather text.
WITH ride AS (
  SELECT DISTINCT seq, key, ts, value AS ride_value FROM ride_topic
  WHERE key IS NOT NULL AND value IS NOT NULL
), weather AS (
  SELECT key, ts, max(seq) AS seq, arg_max({'v': value}, seq).v AS value
  FROM (SELECT DISTINCT seq, key, ts, value FROM weather_topic WHERE key IS NOT NULL)
  GROUP BY key, ts
), joined AS (
  SELECT r.seq, r.key, r.ts, r.ride_value, w.value AS weather_value,
         CASE WHEN r.ride_value LIKE '%|%' AND regexp_replace(r.ride_value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(r.ride_value, '\|+$', ''), '|') END AS f
  FROM ride r ASOF JOIN weather w ON r.key = w.key AND r.ts >= w.ts
  WHERE w.value IS NOT NULL
)
SELECT seq, key, ts, array_to_string(f[2:999], '|') || weather_value AS value FROM joined
