WITH f AS (
  UNPIVOT (SELECT Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime, FlightNum,
                  ActualElapsedTime, CRSElapsedTime, AirTime, ArrDelay, DepDelay, Distance, TaxiIn, TaxiOut,
                  Cancelled, Diverted, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
           FROM flights)
  ON COLUMNS(*) INTO NAME "column" VALUE v
),
h AS (
  UNPIVOT (SELECT price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, CAST(waterfront AS DOUBLE) AS waterfront,
                  CAST(view AS DOUBLE) AS view, CAST(condition AS DOUBLE) AS condition, CAST(grade AS DOUBLE) AS grade,
                  sqft_above, sqft_basement, CAST(yr_built AS DOUBLE) AS yr_built,
                  CAST(yr_renovated AS DOUBLE) AS yr_renovated, lat, long, sqft_living15, sqft_lot15 FROM houses)
  ON COLUMNS(*) INTO NAME "column" VALUE v
),
x AS (
  UNPIVOT (SELECT bid_open, bid_high, bid_low, bid_close FROM fx_bars) ON COLUMNS(*) INTO NAME "column" VALUE v
),
a AS (
  SELECT 'flights' AS table_name, "column", CAST(v AS DOUBLE) AS v FROM f
  UNION ALL SELECT 'houses', "column", CAST(v AS DOUBLE) FROM h
  UNION ALL SELECT 'fx_bars', "column", CAST(v AS DOUBLE) FROM x
)
SELECT table_name, "column", count(*) AS count, avg(v) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM a WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)
GROUP BY table_name, "column"
