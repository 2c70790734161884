WITH f AS (SELECT * FROM flights WHERE Cancelled = 0 AND Diverted = 0),
e AS (
  SELECT 'month' AS grain, Month AS bucket1, 0 AS bucket2, ArrDelay, DepDelay, WeatherDelay FROM f
  UNION ALL SELECT 'month_day', Month, DayofMonth, ArrDelay, DepDelay, WeatherDelay FROM f
  UNION ALL SELECT 'month_week', Month, CAST(floor(DayofMonth / 7) + 1 AS INTEGER), ArrDelay, DepDelay, WeatherDelay FROM f
  UNION ALL SELECT 'weekday', DayOfWeek, 0, ArrDelay, DepDelay, WeatherDelay FROM f
)
SELECT grain, CAST(bucket1 AS INTEGER) AS bucket1, CAST(bucket2 AS INTEGER) AS bucket2,
       count(*) AS flights, avg(ArrDelay) AS mean_arr_delay, avg(DepDelay) AS mean_dep_delay,
       avg(WeatherDelay) AS mean_weather_delay
FROM e GROUP BY grain, bucket1, bucket2
HAVING count(*) > 50 AND avg(ArrDelay) IS NOT NULL AND avg(DepDelay) IS NOT NULL
   AND avg(WeatherDelay) IS NOT NULL
