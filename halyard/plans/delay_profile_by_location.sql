WITH f AS (SELECT * FROM flights WHERE Cancelled = 0 AND Diverted = 0),
e AS (
  SELECT 'origin' AS role, f.Origin AS airport, a.city, a.state, a.country, ArrDelay, DepDelay, WeatherDelay
  FROM f LEFT JOIN airports a ON f.Origin = a.iata
  UNION ALL
  SELECT 'dest', f.Dest, a.city, a.state, a.country, ArrDelay, DepDelay, WeatherDelay
  FROM f LEFT JOIN airports a ON f.Dest = a.iata
)
SELECT role, airport, city, state, country, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay,
       avg(DepDelay) AS mean_dep_delay, avg(WeatherDelay) AS mean_weather_delay
FROM e GROUP BY role, airport, city, state, country
HAVING count(*) > 2000 AND avg(ArrDelay) IS NOT NULL AND avg(DepDelay) IS NOT NULL
   AND avg(WeatherDelay) IS NOT NULL
