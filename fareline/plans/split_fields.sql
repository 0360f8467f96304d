-- One row per field of every ride record, trailing empty fields removed.
WITH r AS (
  SELECT DISTINCT seq,
         CASE WHEN value LIKE '%|%' AND regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS f
  FROM ride_topic WHERE value IS NOT NULL
)
SELECT seq, CAST(generate_subscripts(f, 1) AS INTEGER) AS pos, unnest(f) AS field FROM r
