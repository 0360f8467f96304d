-- First registration of each ride per driver.
SELECT driver, ride_id, min(seq) AS seq, arg_min(ts, seq) AS ts
FROM ride_lifecycle
WHERE ride_id IS NOT NULL AND lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'register'
GROUP BY driver, ride_id
