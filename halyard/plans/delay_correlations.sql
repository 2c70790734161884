WITH m AS (
  SELECT row_number() OVER () AS rid, ArrDelay, DepDelay, CarrierDelay, WeatherDelay, NASDelay,
         SecurityDelay, LateAircraftDelay, Distance, TaxiIn, TaxiOut, AirTime
  FROM flights
),
u AS (
  UNPIVOT m ON ArrDelay, DepDelay, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay,
               LateAircraftDelay, Distance, TaxiIn, TaxiOut, AirTime
  INTO NAME x VALUE v
)
SELECT a.x AS x, b.x AS y, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
            THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS r
FROM u a JOIN u b ON a.rid = b.rid AND a.x <> b.x
GROUP BY a.x, b.x
