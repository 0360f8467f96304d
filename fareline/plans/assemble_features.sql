-- Complete training rows with the seven features packed in order.
SELECT fare_amount,
       [pickup_longtitude, pickup_lattitude, dropoff_longitude, dropoff_latitude, passenger_count, temp, humidity] AS features
FROM fare_training
WHERE fare_amount IS NOT NULL AND pickup_longtitude IS NOT NULL AND pickup_lattitude IS NOT NULL
  AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND passenger_count IS NOT NULL
  AND temp IS NOT NULL AND humidity IS NOT NULL
