-- Ride records without their first field, fields 2-999 kept.
SELECT DISTINCT seq,
       array_to_string((CASE WHEN value LIKE '%|%' AND regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
                             ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END)[2:999], '|') AS value
FROM ride_topic WHERE value IS NOT NULL
