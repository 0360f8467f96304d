-- Rides whose latest register-or-end entry is a registration.
WITH c AS (
  SELECT driver, ride_id, seq, ts, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS a
  FROM ride_lifecycle WHERE ride_id IS NOT NULL
), d AS (
  SELECT driver, ride_id, max(seq) AS seq, arg_max(ts, seq) AS ts, arg_max(a, seq) AS a
  FROM c WHERE a IN ('register', 'end') GROUP BY driver, ride_id
)
SELECT driver, ride_id, seq, ts FROM d WHERE a = 'register'
