-- Weather records decoded: deletion, ok (|temp|pressure|humidity, all numbers) or bad.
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
)
SELECT seq, key, ts, kind,
       CASE WHEN kind = 'ok' THEN CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temp_k,
       CASE WHEN kind = 'ok' THEN CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pressure,
       CASE WHEN kind = 'ok' THEN CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS humidity
FROM c
