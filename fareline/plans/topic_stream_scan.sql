-- The ride topic exactly as landed.
SELECT seq, partition, ts, key, value FROM ride_topic
