-- Ride records whose last lifecycle entry before them is an end or missing.
WITH r AS (
  SELECT DISTINCT seq, string_split(value, '|')[1] AS ride_id, ts FROM ride_topic WHERE value IS NOT NULL
), e AS (
  SELECT DISTINCT seq, ride_id, ts, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS a
  FROM ride_lifecycle WHERE ride_id IS NOT NULL
), latest AS (
  SELECT ride_id, ts, max(seq) AS seq, arg_max(a, seq) AS a
  FROM e WHERE a IN ('register', 'end') GROUP BY ride_id, ts
), found AS (
  SELECT r.seq, r.ride_id, r.ts, l.a, l.seq AS entry_seq
  FROM r ASOF LEFT JOIN latest l ON r.ride_id = l.ride_id AND r.ts >= l.ts
)
SELECT seq, ride_id, ts, CASE WHEN a = 'end' THEN 'ended' ELSE 'unregistered' END AS state, entry_seq
FROM found WHERE ride_id <> '' AND (a IS NULL OR a = 'end')
