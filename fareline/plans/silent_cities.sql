-- Stretches of six hours or more in which a polled city had no weather.
WITH topic AS (
  SELECT min(ts) AS first_ts, max(ts) AS last_ts FROM weather_topic
), reports AS (
  SELECT p.city, w.ts FROM poll_locations p JOIN weather_topic w ON w.key = p.city AND w.value IS NOT NULL
  GROUP BY p.city, w.ts
  UNION ALL
  SELECT city, NULL FROM poll_locations
), steps AS (
  SELECT city, ts AS last_report_ts, lead(ts) OVER (PARTITION BY city ORDER BY ts NULLS FIRST) AS resumed_ts FROM reports
)
SELECT city, last_report_ts, resumed_ts FROM steps, topic
WHERE coalesce(resumed_ts, last_ts) - coalesce(last_report_ts, first_ts) >= INTERVAL 6 HOUR
