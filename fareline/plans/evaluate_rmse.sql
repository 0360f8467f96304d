-- RMSE of the fixed fare model, floored at zero, on complete training rows.
WITH c AS (
  SELECT fare_amount,
         pickup_longtitude * CAST('108.25959144592395' AS DOUBLE)
         + pickup_lattitude * CAST('-68.41790849100914' AS DOUBLE)
         + dropoff_longitude * CAST('63.47345978037886' AS DOUBLE)
         + dropoff_latitude * CAST('-41.653077079072844' AS DOUBLE)
         + passenger_count * CAST('0.0019072719658659212' AS DOUBLE)
         + temp * CAST('0.0013675221694017566' AS DOUBLE)
         + humidity * CAST('-0.006613949833751723' AS DOUBLE)
         + CAST('17203.080732895916' AS DOUBLE) AS raw
  FROM fare_training
  WHERE fare_amount IS NOT NULL AND pickup_longtitude IS NOT NULL AND pickup_lattitude IS NOT NULL
    AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND passenger_count IS NOT NULL
    AND temp IS NOT NULL AND humidity IS NOT NULL
)
SELECT count(*) AS rows, sqrt(avg(pow(CASE WHEN raw < 0 THEN 0.0 ELSE raw END - fare_amount, 2))) AS rmse FROM c
