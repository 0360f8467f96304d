-- Score and fare floored at zero for every enriched record, nulls where unscorable.
WITH r AS (
  SELECT DISTINCT seq, key, ts, value,
         CASE WHEN value LIKE '%|%' AND regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS f
  FROM enriched_topic
), n AS (
  SELECT seq, key, ts, value,
         [CASE WHEN coalesce(regexp_full_match(regexp_replace(f[i], '^\s+|\s+$', '', 'g'),
                  '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false)
               THEN CAST(regexp_replace(f[i], '^\s+|\s+$', '', 'g') AS DOUBLE) END FOR i IN range(1, 9)] AS x,
         value IS NOT NULL AND len(f) >= 8 AS long_enough
  FROM r
), s AS (
  SELECT seq, key, ts, value, x,
         CASE WHEN long_enough AND x[1] IS NOT NULL AND x[2] IS NOT NULL AND x[3] IS NOT NULL AND x[4] IS NOT NULL
                   AND x[5] IS NOT NULL AND x[6] IS NOT NULL AND x[8] IS NOT NULL
              THEN x[1] * CAST('108.25959144592395' AS DOUBLE)
                   + x[2] * CAST('-68.41790849100914' AS DOUBLE)
                   + x[3] * CAST('63.47345978037886' AS DOUBLE)
                   + x[4] * CAST('-41.653077079072844' AS DOUBLE)
                   + x[5] * CAST('0.0019072719658659212' AS DOUBLE)
                   + (x[6] - CAST('273.15' AS DOUBLE)) * CAST('0.0013675221694017566' AS DOUBLE)
                   + x[8] * CAST('-0.006613949833751723' AS DOUBLE)
                   + CAST('17203.080732895916' AS DOUBLE) END AS score
  FROM n
)
SELECT seq, score, CASE WHEN score < 0 THEN 0.0 ELSE score END AS fare FROM s
