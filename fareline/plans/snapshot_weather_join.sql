-- Every keyed ride with the current weather of its key (greatest seq, not deleted).
WITH cur AS (
  SELECT key, max(seq) AS weather_seq, arg_max({'v': value}, seq).v AS weather_value
  FROM weather_topic WHERE key IS NOT NULL GROUP BY key
), ride AS (
  SELECT DISTINCT seq, key, value AS ride_value FROM ride_topic
  WHERE key IS NOT NULL AND value IS NOT NULL
)
SELECT r.seq, r.key, r.ride_value, c.weather_seq, c.weather_value
FROM ride r JOIN cur c ON r.key = c.key
WHERE c.weather_value IS NOT NULL
