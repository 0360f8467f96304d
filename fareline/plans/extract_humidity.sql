-- First match of the service's fixed pattern in each unquoted response body, group 2.
WITH r AS (SELECT DISTINCT response_id, replace(body, '"', '') AS c FROM weather_responses WHERE body IS NOT NULL)
SELECT response_id,
       CASE WHEN regexp_matches(c, '(humidity?):\s*\.*(\d*)') THEN regexp_extract(c, '(humidity?):\s*\.*(\d*)', 2) END AS humidity_text
FROM r
