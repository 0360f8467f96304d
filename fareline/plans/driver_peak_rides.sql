-- The greatest number of rides that each driver had active at once, and when it was first reached.
WITH entries AS (
  SELECT DISTINCT driver, ride_id, seq, ts, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS a
  FROM ride_lifecycle WHERE ride_id IS NOT NULL
), steps AS (
  SELECT *, coalesce(lag(a) OVER (PARTITION BY driver, ride_id ORDER BY seq), 'end') AS before
  FROM entries WHERE a IN ('register', 'end')
), counts AS (
  SELECT driver, seq, ts, sum(CASE WHEN a = 'register' THEN 1 ELSE -1 END) OVER (PARTITION BY driver ORDER BY seq) AS rides
  FROM steps WHERE a <> before
)
SELECT driver, rides AS most_rides, seq AS peak_seq, ts AS peak_ts FROM counts
QUALIFY row_number() OVER (PARTITION BY driver ORDER BY rides DESC, seq) = 1
