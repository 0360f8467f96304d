-- Typed rides written back as six-field wire records.
WITH r AS (
  SELECT DISTINCT seq,
         CASE WHEN value LIKE '%|%' AND regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS f
  FROM ride_topic WHERE value IS NOT NULL
), t AS (
  SELECT seq, f[1] AS ride_id,
         [CAST(regexp_replace(f[i], '^\s+|\s+$', '', 'g') AS DOUBLE) FOR i IN range(2, 6)] AS x,
         CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS BIGINT) AS passengers
  FROM r
  WHERE len(f) = 6
    AND list_bool_and([regexp_full_match(regexp_replace(f[i], '^\s+|\s+$', '', 'g'),
                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') FOR i IN range(2, 6)])
    AND regexp_full_match(regexp_replace(f[6], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
)
SELECT seq, ride_id || '|' || CAST(x[1] AS VARCHAR) || '|' || CAST(x[2] AS VARCHAR) || '|' || CAST(x[3] AS VARCHAR)
            || '|' || CAST(x[4] AS VARCHAR) || '|' || CAST(passengers AS VARCHAR) AS value
FROM t
