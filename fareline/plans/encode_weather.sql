-- Usable responses as weather wire records under their city.
WITH r AS (
  SELECT DISTINCT response_id, ts, city, status, body,
         CASE WHEN json_valid(body) THEN body END AS j
  FROM weather_responses
), v AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS valid FROM r
), p AS (
  SELECT *,
         CASE WHEN valid AND json_type(j, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(json_extract(j, '$.main.temp') AS DOUBLE) END AS temp_k,
         CASE WHEN valid AND json_type(j, '$.main.pressure') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(json_extract(j, '$.main.pressure') AS DOUBLE) END AS pressure,
         CASE WHEN valid AND json_type(j, '$.main.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(json_extract(j, '$.main.humidity') AS DOUBLE) END AS humidity
  FROM v
), q AS (
  SELECT *,
         CASE WHEN status <> 200 THEN 'http_status'
              WHEN NOT valid THEN 'bad_body'
              WHEN temp_k IS NULL OR pressure IS NULL OR humidity IS NULL THEN 'missing_field' END AS reason
  FROM p
)
SELECT response_id, city AS key, '|' || CAST(temp_k AS VARCHAR) || '|' || CAST(CAST(trunc(pressure) AS BIGINT) AS VARCHAR) || '|' || CAST(CAST(trunc(humidity) AS BIGINT) AS VARCHAR) AS value FROM q WHERE reason IS NULL
