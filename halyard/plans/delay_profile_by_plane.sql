WITH p AS (
  SELECT tailnum, any_value(aircraft_type) AS aircraft_type, any_value(engine_type) AS engine_type,
         any_value(year) AS yr
  FROM planes GROUP BY tailnum HAVING count(*) = 1
),
j AS (
  SELECT f.*, p.aircraft_type, p.engine_type,
         CASE WHEN regexp_full_match(p.yr, '[0-9]+') AND TRY_CAST(p.yr AS INTEGER) > 0
              THEN TRY_CAST(p.yr AS INTEGER) END AS built
  FROM flights f JOIN p ON f.TailNum = p.tailnum
  WHERE f.Cancelled = 0 AND f.Diverted = 0
),
e AS (
  SELECT 'age' AS grain, CAST(Year - built AS VARCHAR) AS key1, '' AS key2, ArrDelay, DepDelay, WeatherDelay
  FROM j WHERE built IS NOT NULL AND Year - built >= 0 AND Year - built < 1500
  UNION ALL
  SELECT 'type', aircraft_type, engine_type, ArrDelay, DepDelay, WeatherDelay FROM j
)
SELECT grain, key1, key2, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay,
       avg(DepDelay) AS mean_dep_delay, avg(WeatherDelay) AS mean_weather_delay
FROM e GROUP BY grain, key1, key2
HAVING count(*) > 50 AND avg(ArrDelay) IS NOT NULL AND avg(DepDelay) IS NOT NULL
   AND avg(WeatherDelay) IS NOT NULL
