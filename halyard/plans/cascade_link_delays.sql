SELECT Origin, Dest, CAST(floor(CRSDepTime / 100) AS INTEGER) AS dep_hour,
       CAST(floor(CRSArrTime / 100) AS INTEGER) AS arr_hour, count(*) AS flights,
       avg(DepDelay) AS mean_dep_delay, avg(ArrDelay) AS mean_arr_delay
FROM flights WHERE Cancelled = 0 AND Diverted = 0 GROUP BY 1, 2, 3, 4
