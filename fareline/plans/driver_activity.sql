-- Per driver: lifecycle entries once per seq, registrations, ends, other actions,
-- entries without a ride id, and rides whose latest counted entry is a registration.
WITH log AS (
  SELECT DISTINCT seq, driver, ride_id, ts, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS a
  FROM ride_lifecycle
), counts AS (
  SELECT driver, count(*) AS entries,
         count(*) FILTER (WHERE a = 'register') AS registrations,
         count(*) FILTER (WHERE a = 'end') AS ends,
         count(*) FILTER (WHERE a NOT IN ('register', 'end')) AS other_actions,
         count(*) FILTER (WHERE ride_id IS NULL) AS missing_ride_id
  FROM log GROUP BY driver
), decided AS (
  SELECT driver, ride_id, arg_max(a, seq) AS a
  FROM log WHERE ride_id IS NOT NULL AND a IN ('register', 'end') GROUP BY driver, ride_id
), open_rides AS (
  SELECT driver, count(*) AS active_rides FROM decided WHERE a = 'register' GROUP BY driver
)
SELECT c.*, coalesce(o.active_rides, 0) AS active_rides FROM counts c LEFT JOIN open_rides o USING (driver)
