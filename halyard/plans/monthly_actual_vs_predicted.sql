SELECT CASE WHEN Year = 2007 THEN 'early' ELSE 'late' END AS split, Month, count(*) AS n,
       avg(ArrDelay) AS mean_actual, avg(DepDelay) AS mean_predicted
FROM flights
WHERE ArrDelay IS NOT NULL AND DepDelay IS NOT NULL AND Year IN (2007, 2008)
GROUP BY 1, 2
