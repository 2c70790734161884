WITH p AS (SELECT Month, CAST(ArrDelay AS DOUBLE) AS a, CAST(DepDelay AS DOUBLE) AS p FROM flights
           WHERE ArrDelay IS NOT NULL AND DepDelay IS NOT NULL),
e AS (SELECT Month, a, p FROM p UNION ALL SELECT 0, a, p FROM p),
g AS (
  SELECT Month, count(*) AS n, sum((a - p) * (a - p)) AS sse, avg(abs(a - p)) AS mae,
         max(abs(a - p)) AS max_error, avg(abs(a - p) / abs(CASE WHEN a = 0 THEN 1 ELSE a END)) AS mape,
         var_pop(a) * count(*) AS tss,
         CASE WHEN count(*) >= 2 AND stddev_samp(a) > 0 AND stddev_samp(p) > 0
              THEN covar_samp(a, p) / (stddev_samp(a) * stddev_samp(p)) END AS corr,
         avg(a) AS mean_actual, avg(p) AS mean_predicted
  FROM e GROUP BY Month
)
SELECT Month, n, sqrt(sse / n) AS rmse, mae, max_error, mape,
       CASE WHEN tss > 0 THEN 1 - sse / tss END AS r2,
       CASE WHEN n - 2 > 0 AND tss > 0 THEN 1 - (sse / tss) * (n - 1) / (n - 2) END AS adj_r2,
       corr, mean_actual, mean_predicted
FROM g
