-- The cut of each city's readings that explains most of their spread.
WITH r AS (
  SELECT DISTINCT seq, key, ts, value,
         CASE WHEN value LIKE '%|%' AND regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS f
  FROM weather_topic
), c AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'deletion'
              WHEN len(f) = 4 AND f[1] = ''
                   AND list_bool_and([coalesce(regexp_full_match(regexp_replace(f[i], '^\s+|\s+$', '', 'g'),
                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) FOR i IN range(2, 5)]) THEN 'ok'
              ELSE 'bad' END AS kind
  FROM r
), d AS (
SELECT seq, key, ts, kind,
       CASE WHEN kind = 'ok' THEN CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temp_k,
       CASE WHEN kind = 'ok' THEN CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pressure,
       CASE WHEN kind = 'ok' THEN CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS humidity
FROM c
), x AS (
  SELECT key, seq, ts, unnest(['temp_k', 'pressure', 'humidity']) AS reading, unnest([temp_k, pressure, humidity]) AS x
  FROM d WHERE kind = 'ok' AND key IS NOT NULL
), g AS (
  SELECT *, avg(x) OVER a AS m, count(*) OVER a AS n, min(x) OVER a < max(x) OVER a AS moves
  FROM x WHERE isfinite(x) WINDOW a AS (PARTITION BY key, reading)
), p AS (
  SELECT *, sum((x - m) * (x - m)) OVER (PARTITION BY key, reading) AS q,
         sum(x - m) OVER (PARTITION BY key, reading ORDER BY ts, seq) - (x - m) AS s,
         row_number() OVER (PARTITION BY key, reading ORDER BY ts, seq) - 1 AS n1
  FROM g WHERE moves
), cuts AS (
  SELECT *, s * s * n / (n1 * (n - n1)) / q AS strength FROM p WHERE n1 > 0
), b AS (
  SELECT *, max(strength) OVER (PARTITION BY key, reading) AS best FROM cuts
)
SELECT key, reading, n AS observations, seq AS shift_seq, ts AS shift_ts,
       m + s / n1 AS mean_before, m - s / (n - n1) AS mean_after, strength
FROM b WHERE strength >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY key, reading ORDER BY ts, seq) = 1
