-- Counts, means and greatest difference of cumulative shares, live features against training.
WITH r AS (
  SELECT DISTINCT seq, string_split(regexp_replace(value, '\|+$', ''), '|') AS f FROM enriched_topic WHERE value IS NOT NULL
), n AS (
  SELECT [CASE WHEN regexp_full_match(regexp_replace(f[i], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
               THEN TRY_CAST(regexp_replace(f[i], '^\s+|\s+$', '', 'g') AS DOUBLE) END FOR i IN range(1, 9)] AS x
  FROM r WHERE len(f) >= 8
), good AS (
  SELECT x FROM n WHERE isfinite(x[1]) AND isfinite(x[2]) AND isfinite(x[3]) AND isfinite(x[4])
                    AND isfinite(x[5]) AND isfinite(x[6]) AND isfinite(x[8])
), live AS (
  SELECT x[1] AS pickup_longtitude, x[2] AS pickup_lattitude, x[3] AS dropoff_longitude, x[4] AS dropoff_latitude,
         x[5] AS passenger_count, x[6] - CAST('273.15' AS DOUBLE) AS temp, x[8] AS humidity
  FROM good
), both_sides AS (
  SELECT feature, v, 1 AS t, 0 AS l
  FROM (UNPIVOT (SELECT * EXCLUDE (fare_amount) FROM fare_training) ON COLUMNS(*) INTO NAME feature VALUE v) WHERE isfinite(v)
  UNION ALL
  SELECT feature, v, 0, 1 FROM (UNPIVOT live ON COLUMNS(*) INTO NAME feature VALUE v)
), distinct_values AS (
  SELECT feature, v, sum(t) AS t, sum(l) AS l FROM both_sides GROUP BY feature, v
), steps AS (
  SELECT feature, v, t, l,
         sum(t) OVER (PARTITION BY feature ORDER BY v) / nullif(sum(t) OVER (PARTITION BY feature), 0)
         - sum(l) OVER (PARTITION BY feature ORDER BY v) / nullif(sum(l) OVER (PARTITION BY feature), 0) AS apart
  FROM distinct_values
)
SELECT n.feature, coalesce(sum(t), 0)::BIGINT AS training_values, coalesce(sum(l), 0)::BIGINT AS live_values,
       sum(v * t) / nullif(sum(t), 0) AS training_mean, sum(v * l) / nullif(sum(l), 0) AS live_mean, max(abs(apart)) AS distance
FROM (SELECT unnest(['pickup_longtitude', 'pickup_lattitude', 'dropoff_longitude', 'dropoff_latitude',
                     'passenger_count', 'temp', 'humidity']) AS feature) n
LEFT JOIN steps s ON s.feature = n.feature GROUP BY n.feature
