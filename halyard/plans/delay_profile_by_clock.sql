WITH f AS (
  SELECT *, CAST(floor(CRSDepTime / 100) AS INTEGER) AS dh, CAST(floor(CRSArrTime / 100) AS INTEGER) AS ah
  FROM flights WHERE Cancelled = 0 AND Diverted = 0
),
e AS (
  SELECT 'dep_hour' AS grain, dh AS bucket1, 0 AS bucket2, ArrDelay, DepDelay, WeatherDelay FROM f
  UNION ALL SELECT 'arr_hour', ah, 0, ArrDelay, DepDelay, WeatherDelay FROM f
  UNION ALL SELECT 'dep_daypart', CAST(floor(dh / 6) AS INTEGER), 0, ArrDelay, DepDelay, WeatherDelay FROM f
  UNION ALL SELECT 'arr_daypart', CAST(floor(ah / 6) AS INTEGER), 0, ArrDelay, DepDelay, WeatherDelay FROM f
  UNION ALL SELECT 'arr_hour_daypart', ah, CAST(floor(ah / 6) AS INTEGER), ArrDelay, DepDelay, WeatherDelay FROM f
)
SELECT grain, CAST(bucket1 AS INTEGER) AS bucket1, CAST(bucket2 AS INTEGER) AS bucket2,
       count(*) AS flights, avg(ArrDelay) AS mean_arr_delay, avg(DepDelay) AS mean_dep_delay,
       avg(WeatherDelay) AS mean_weather_delay
FROM e GROUP BY grain, bucket1, bucket2
HAVING count(*) > 50 AND avg(ArrDelay) IS NOT NULL AND avg(DepDelay) IS NOT NULL
   AND avg(WeatherDelay) IS NOT NULL
