-- Every ride record keyed NY.
SELECT DISTINCT seq, ts, 'NY' AS key, value FROM ride_topic
