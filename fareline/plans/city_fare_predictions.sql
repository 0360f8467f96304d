-- Fares of historical rides, each ride taking the weather of its own key.
WITH ride AS (
  SELECT DISTINCT seq, key, ts, value,
         CASE WHEN value LIKE '%|%' AND regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS f
  FROM ride_topic WHERE value IS NOT NULL AND key IS NOT NULL
), ride_ok AS (
  SELECT seq, key, ts, f[1] AS ride_id,
         CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) AS x1,
         CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) AS x2,
         CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DOUBLE) AS x3,
         CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DOUBLE) AS x4,
         CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS DOUBLE) AS x5
  FROM ride
  WHERE len(f) = 6
    AND list_bool_and([regexp_full_match(regexp_replace(f[i], '^\s+|\s+$', '', 'g'),
                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') FOR i IN range(2, 7)])
), weather AS (
  SELECT key, ts, arg_max({'v': value}, seq).v AS value, max(seq) AS seq
  FROM (SELECT DISTINCT seq, key, ts, value FROM weather_topic WHERE key IS NOT NULL)
  GROUP BY key, ts
), weather_f AS (
  SELECT key, ts, seq, value,
         CASE WHEN value LIKE '%|%' AND regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS f
  FROM weather
), pairs AS (
  SELECT r.*, w.value AS w_value, w.f AS wf
  FROM ride_ok r ASOF JOIN weather_f w ON r.key = w.key AND r.ts >= w.ts
)
SELECT seq, key, ride_id, ts, CASE WHEN raw < 0 THEN 0.0 ELSE raw END AS fare
FROM (
  SELECT seq, key, ride_id, ts,
         x1 * CAST('108.25959144592395' AS DOUBLE)
         + x2 * CAST('-68.41790849100914' AS DOUBLE)
         + x3 * CAST('63.47345978037886' AS DOUBLE)
         + x4 * CAST('-41.653077079072844' AS DOUBLE)
         + x5 * CAST('0.0019072719658659212' AS DOUBLE)
         + (CAST(regexp_replace(wf[2], '^\s+|\s+$', '', 'g') AS DOUBLE) - CAST('273.15' AS DOUBLE))
           * CAST('0.0013675221694017566' AS DOUBLE)
         + CAST(regexp_replace(wf[4], '^\s+|\s+$', '', 'g') AS DOUBLE) * CAST('-0.006613949833751723' AS DOUBLE)
         + CAST('17203.080732895916' AS DOUBLE) AS raw
  FROM pairs
  WHERE w_value IS NOT NULL AND len(wf) = 4 AND wf[1] = ''
    AND regexp_full_match(regexp_replace(wf[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND regexp_full_match(regexp_replace(wf[4], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
)
