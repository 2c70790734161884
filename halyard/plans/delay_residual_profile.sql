WITH d AS (SELECT CAST(DepDelay AS DOUBLE) AS x, CAST(ArrDelay AS DOUBLE) AS y FROM flights
           WHERE ArrDelay IS NOT NULL AND DepDelay IS NOT NULL),
fit AS (SELECT covar_pop(x, y) / var_pop(x) AS b, avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS a,
               min(x) AS xlo, max(x) AS xhi FROM d),
r AS (SELECT *, least(a + b * xlo, a + b * xhi) AS lo, greatest(a + b * xlo, a + b * xhi) AS hi FROM fit),
bb AS (
  SELECT CAST(CASE WHEN xhi = xlo THEN 1
              ELSE least(floor((CASE WHEN b >= 0 THEN x - xlo ELSE xhi - x END) * 20 / (xhi - xlo)) + 1, 20)
              END AS INTEGER) AS bin,
         y - (a + b * x) AS residual, lo, hi
  FROM d, r
)
SELECT bin, any_value(lo) + (any_value(hi) - any_value(lo)) * (bin - 1) / 20 AS bin_low,
       any_value(lo) + (any_value(hi) - any_value(lo)) * bin / 20 AS bin_high,
       count(*) AS n, avg(residual) AS mean_residual,
       CASE WHEN count(*) > 1 THEN stddev_samp(residual) END AS sd_residual
FROM bb GROUP BY bin
