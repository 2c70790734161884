WITH p AS (
  SELECT UniqueCarrier, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay,
         avg(DepDelay) AS mean_dep_delay, avg(NASDelay) AS mean_nas_delay
  FROM flights WHERE Cancelled = 0 AND Diverted = 0 GROUP BY UniqueCarrier
), k AS (
  SELECT * FROM p WHERE flights > 1000 AND mean_arr_delay IS NOT NULL
    AND mean_dep_delay IS NOT NULL AND mean_nas_delay IS NOT NULL
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (ORDER BY mean_arr_delay) AS INTEGER) AS rank FROM k
) WHERE rank <= 10
