WITH f AS (SELECT * FROM flights WHERE Cancelled = 0 AND Diverted = 0),
e AS (
  SELECT 'origin' AS role, Origin AS airport, ArrDelay, DepDelay, WeatherDelay FROM f
  UNION ALL
  SELECT 'dest', Dest, ArrDelay, DepDelay, WeatherDelay FROM f
)
SELECT role, airport, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay,
       avg(DepDelay) AS mean_dep_delay, avg(WeatherDelay) AS mean_weather_delay
FROM e GROUP BY role, airport
HAVING count(*) > 2000 AND avg(ArrDelay) IS NOT NULL AND avg(DepDelay) IS NOT NULL
   AND avg(WeatherDelay) IS NOT NULL
