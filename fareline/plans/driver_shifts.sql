-- Shifts of each driver: a pause of more than eight hours begins a new one.
WITH entries AS (
  SELECT DISTINCT seq, ts, driver, ride_id, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action FROM ride_lifecycle
), marked AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY driver ORDER BY ts, seq) + INTERVAL 8 HOUR THEN 0 ELSE 1 END AS begins
  FROM entries
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY driver ORDER BY ts, seq) AS shift FROM marked
)
SELECT driver, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS entries,
       count(DISTINCT CASE WHEN action = 'register' THEN ride_id END) AS rides
FROM numbered GROUP BY driver, shift
