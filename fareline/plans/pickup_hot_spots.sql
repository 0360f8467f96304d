-- How far the pickups of each cell and day, and of those next to it, exceed chance.
WITH r AS (
  SELECT DISTINCT seq, ts, string_split(regexp_replace(value, '\|+$', ''), '|') AS f FROM ride_topic WHERE value LIKE '%|%'
), g AS (
  SELECT ts, [regexp_replace(x, '^\s+|\s+$', '', 'g') FOR x IN f] AS f FROM r WHERE len(f) = 6
), c AS (
  SELECT CAST(floor(TRY_CAST(f[2] AS DECIMAL(38, 30)) * 100) AS INT) AS cell_x,
         CAST(floor(TRY_CAST(f[3] AS DECIMAL(38, 30)) * 100) AS INT) AS cell_y, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM g WHERE list_bool_and([regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') FOR x IN f[2:6]])
    AND CAST(f[2] AS DOUBLE) BETWEEN -75 AND -72 AND CAST(f[3] AS DOUBLE) BETWEEN 40 AND 42
), n AS (
  SELECT cell_x, cell_y, day, count(*) AS pickups FROM c
  WHERE cell_x BETWEEN -7425 AND -7299 AND cell_y BETWEEN 4056 AND 4170 GROUP BY ALL
), t AS (
  SELECT min(day) AS a, max(day) AS b, 127 * 115 * (max(day) - min(day) + 1) AS n,
         sum(pickups) / (127 * 115 * (max(day) - min(day) + 1)) AS m, sum(pickups * pickups) AS q FROM n
), s AS (
  SELECT x.cell_x, x.cell_y, x.day, x.pickups, sum(y.pickups) AS near
  FROM n x JOIN n y ON y.cell_x BETWEEN x.cell_x - 1 AND x.cell_x + 1 AND y.cell_y BETWEEN x.cell_y - 1 AND x.cell_y + 1
    AND y.day BETWEEN x.day - 1 AND x.day + 1
  GROUP BY x.cell_x, x.cell_y, x.day, x.pickups
), k AS (
  SELECT s.*, t.*, (3 - CAST(cell_x IN (-7425, -7299) AS INT)) * (3 - CAST(cell_y IN (4056, 4170) AS INT))
         * (3 - CAST(day = a AS INT) - CAST(day = b AS INT)) AS k
  FROM s, t
)
SELECT cell_x, cell_y, day, pickups, (near - m * k) / (sqrt(q / n - m * m) * sqrt((n * k - k * k) / (n - 1))) AS score FROM k
