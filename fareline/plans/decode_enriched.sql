-- Enriched records read by position as doubles; ok marks records that can be scored.
WITH r AS (
  SELECT DISTINCT seq, key, value,
         CASE WHEN value LIKE '%|%' AND regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS f
  FROM enriched_topic
), n AS (
  SELECT seq, key,
         [CASE WHEN coalesce(regexp_full_match(regexp_replace(f[i], '^\s+|\s+$', '', 'g'),
                  '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false)
               THEN CAST(regexp_replace(f[i], '^\s+|\s+$', '', 'g') AS DOUBLE) END FOR i IN range(1, 9)] AS x,
         value IS NOT NULL AND len(f) >= 8 AS long_enough
  FROM r
), o AS (
  SELECT seq, key, x,
         long_enough AND x[1] IS NOT NULL AND x[2] IS NOT NULL AND x[3] IS NOT NULL AND x[4] IS NOT NULL
           AND x[5] IS NOT NULL AND x[6] IS NOT NULL AND x[8] IS NOT NULL AS ok
  FROM n
)
SELECT seq, key, ok,
       CASE WHEN ok THEN x[1] END AS pickup_longitude,
       CASE WHEN ok THEN x[2] END AS pickup_latitude,
       CASE WHEN ok THEN x[3] END AS dropoff_longitude,
       CASE WHEN ok THEN x[4] END AS dropoff_latitude,
       CASE WHEN ok THEN x[5] END AS passenger_count,
       CASE WHEN ok THEN x[6] END AS temp_k,
       CASE WHEN ok THEN x[7] END AS pressure,
       CASE WHEN ok THEN x[8] END AS humidity
FROM o
