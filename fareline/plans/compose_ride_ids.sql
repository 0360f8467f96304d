-- Ride ids recomposed from driver, slot and number; conforms when equal to the logged id.
WITH r AS (
  SELECT DISTINCT seq, driver, ride_id, string_split(ride_id, '-') AS p FROM ride_lifecycle WHERE ride_id IS NOT NULL
), s AS (
  SELECT seq, driver, ride_id,
         CASE WHEN len(p) >= 2 AND regexp_full_match(p[-2], '[0-9]+') AND TRY_CAST(p[-2] AS INTEGER) BETWEEN 1 AND 5
              THEN TRY_CAST(p[-2] AS INTEGER) END AS slot,
         CASE WHEN regexp_full_match(p[-1], '[0-9]+') AND TRY_CAST(p[-1] AS INTEGER) BETWEEN 0 AND 99
              THEN TRY_CAST(p[-1] AS INTEGER) END AS n
  FROM r
)
SELECT seq, slot, n,
       CASE WHEN slot IS NOT NULL AND n IS NOT NULL THEN lower(driver) || '-' || slot || '-' || n END AS composed,
       coalesce(lower(driver) || '-' || slot || '-' || n = ride_id, false) AS conforms
FROM s
