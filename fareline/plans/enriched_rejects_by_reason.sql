-- Unscorable enriched records counted per key and reason.
WITH r AS (
  SELECT DISTINCT seq, key, value,
         CASE WHEN value LIKE '%|%' AND regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS f
  FROM enriched_topic
), c AS (
  SELECT key,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN len(f) < 8 THEN 'too_few_fields'
              WHEN NOT list_bool_and([coalesce(regexp_full_match(regexp_replace(f[i], '^\s+|\s+$', '', 'g'),
                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) FOR i IN [1, 2, 3, 4, 5, 6, 8]]) THEN 'not_number'
         END AS reason
  FROM r
)
SELECT key, reason, count(*) AS records FROM c WHERE reason IS NOT NULL GROUP BY key, reason
