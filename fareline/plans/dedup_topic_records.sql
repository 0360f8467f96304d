-- One row per seq of the ride topic with the number of landed copies.
SELECT seq, any_value(partition) AS partition, any_value(ts) AS ts, any_value(key) AS key,
       any_value(value) AS value, CAST(count(*) AS INTEGER) AS copies
FROM ride_topic GROUP BY seq
