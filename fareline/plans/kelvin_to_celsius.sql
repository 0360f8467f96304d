-- Weather records whose second field is a number, that number minus 273.15.
WITH r AS (
  SELECT DISTINCT seq,
         (CASE WHEN value LIKE '%|%' AND regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
               ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END)[2] AS t
  FROM weather_topic
)
SELECT seq, CAST(regexp_replace(t, '^\s+|\s+$', '', 'g') AS DOUBLE) - CAST('273.15' AS DOUBLE) AS temp_c
FROM r WHERE regexp_full_match(regexp_replace(t, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
