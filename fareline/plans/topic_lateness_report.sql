-- Per partition of the ride topic: records arriving with a time earlier than an earlier record.
WITH r AS (SELECT DISTINCT partition, seq, ts FROM ride_topic),
p AS (
  SELECT partition, seq, ts,
         max(ts) OVER (PARTITION BY partition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM r
)
SELECT partition, count(*) AS records,
       count(*) FILTER (WHERE ts < prior) AS late_records,
       coalesce(max((epoch_us(prior) - epoch_us(ts)) / 1e6) FILTER (WHERE ts < prior), 0.0) AS max_lateness_s,
       count(*) FILTER (WHERE ts < prior) / count(*) AS p_late
FROM p GROUP BY partition
