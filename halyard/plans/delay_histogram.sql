WITH v AS (SELECT CAST(ArrDelay AS DOUBLE) AS v FROM flights WHERE ArrDelay IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
s AS (SELECT CAST(DepDelay AS DOUBLE) AS x, CAST(ArrDelay AS DOUBLE) AS y FROM flights
      WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL),
q AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM s)
SELECT 'hist' AS kind,
       CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / (hi - lo) * 50) + 1, 50) END AS INTEGER) AS x_bin,
       0 AS y_bin, count(*) AS count
FROM v, r GROUP BY 1, 2, 3
UNION ALL
SELECT 'scatter',
       CAST(CASE WHEN xhi = xlo THEN 1 ELSE least(floor((x - xlo) / (xhi - xlo) * 30) + 1, 30) END AS INTEGER),
       CAST(CASE WHEN yhi = ylo THEN 1 ELSE least(floor((y - ylo) / (yhi - ylo) * 30) + 1, 30) END AS INTEGER),
       count(*)
FROM s, q GROUP BY 1, 2, 3
