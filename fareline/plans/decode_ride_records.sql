-- Ride records decoded into typed rides, with a reason for each rejected record.
WITH r AS (
  SELECT DISTINCT seq, key, ts, value,
         CASE WHEN value LIKE '%|%' AND regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS f
  FROM ride_topic
), c AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN len(f) <> 6 THEN 'field_count'
              WHEN NOT list_bool_and([coalesce(regexp_full_match(regexp_replace(f[i], '^\s+|\s+$', '', 'g'),
                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) FOR i IN range(2, 7)]) THEN 'not_number'
         END AS reason
  FROM r
)
SELECT seq, key, ts, reason,
       CASE WHEN reason IS NULL THEN f[1] END AS ride_id,
       CASE WHEN reason IS NULL THEN CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pickup_longitude,
       CASE WHEN reason IS NULL THEN CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pickup_latitude,
       CASE WHEN reason IS NULL THEN CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dropoff_longitude,
       CASE WHEN reason IS NULL THEN CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dropoff_latitude,
       CASE WHEN reason IS NULL THEN CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS passenger_count
FROM c
