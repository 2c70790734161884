WITH g AS (
  SELECT count(*) AS n, covar_pop(sqft_living, price) AS cxy, var_pop(sqft_living) AS vx, var_pop(price) AS vy,
         avg(sqft_living) AS mx, avg(price) AS my
  FROM houses WHERE price IS NOT NULL AND sqft_living IS NOT NULL
)
SELECT n, CASE WHEN vx > 0 THEN cxy / vx END AS slope, my - CASE WHEN vx > 0 THEN cxy / vx END * mx AS intercept,
       CASE WHEN vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2,
       sqrt(greatest(0, vy - coalesce(CASE WHEN vx > 0 THEN cxy / vx END * cxy, 0))) AS rmse
FROM g
