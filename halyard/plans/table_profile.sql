WITH t AS (
  SELECT 'flights' AS table_name, '_table' AS "column", count(*) AS rows, 29 AS nulls FROM flights
  UNION ALL SELECT 'fx_bars', '_table', count(*), 7 FROM fx_bars
  UNION ALL SELECT 'houses', '_table', count(*), 21 FROM houses
),
f AS (
  SELECT 'flights' AS table_name, k AS "column", count(*) AS rows,
         sum(CASE WHEN v IS NULL OR v = '' THEN 1 ELSE 0 END) AS nulls
  FROM (SELECT unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v
        FROM (SELECT MAP {'Year': CAST(Year AS VARCHAR), 'Month': CAST(Month AS VARCHAR), 'DayofMonth': CAST(DayofMonth AS VARCHAR),
              'DayOfWeek': CAST(DayOfWeek AS VARCHAR), 'DepTime': CAST(DepTime AS VARCHAR), 'CRSDepTime': CAST(CRSDepTime AS VARCHAR),
              'ArrTime': CAST(ArrTime AS VARCHAR), 'CRSArrTime': CAST(CRSArrTime AS VARCHAR), 'UniqueCarrier': coalesce(UniqueCarrier, NULL),
              'FlightNum': CAST(FlightNum AS VARCHAR), 'TailNum': TailNum, 'ActualElapsedTime': CAST(ActualElapsedTime AS VARCHAR),
              'CRSElapsedTime': CAST(CRSElapsedTime AS VARCHAR), 'AirTime': CAST(AirTime AS VARCHAR), 'ArrDelay': CAST(ArrDelay AS VARCHAR),
              'DepDelay': CAST(DepDelay AS VARCHAR), 'Origin': Origin, 'Dest': Dest, 'Distance': CAST(Distance AS VARCHAR),
              'TaxiIn': CAST(TaxiIn AS VARCHAR), 'TaxiOut': CAST(TaxiOut AS VARCHAR), 'Cancelled': CAST(Cancelled AS VARCHAR),
              'CancellationCode': CancellationCode, 'Diverted': CAST(Diverted AS VARCHAR), 'CarrierDelay': CAST(CarrierDelay AS VARCHAR),
              'WeatherDelay': CAST(WeatherDelay AS VARCHAR), 'NASDelay': CAST(NASDelay AS VARCHAR),
              'SecurityDelay': CAST(SecurityDelay AS VARCHAR), 'LateAircraftDelay': CAST(LateAircraftDelay AS VARCHAR)} AS m
              FROM flights))
  GROUP BY k
),
x AS (
  SELECT 'fx_bars' AS table_name, k AS "column", count(*) AS rows,
         sum(CASE WHEN v IS NULL OR v = '' OR v = 'nan' THEN 1 ELSE 0 END) AS nulls
  FROM (SELECT unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v
        FROM (SELECT MAP {'symbol': symbol, 'time_local': time_local, 'bid_open': CAST(bid_open AS VARCHAR),
              'bid_high': CAST(bid_high AS VARCHAR), 'bid_low': CAST(bid_low AS VARCHAR),
              'bid_close': CAST(bid_close AS VARCHAR), 'tick_volume': CAST(tick_volume AS VARCHAR)} AS m FROM fx_bars))
  GROUP BY k
),
h AS (
  SELECT 'houses' AS table_name, k AS "column", count(*) AS rows,
         sum(CASE WHEN v IS NULL OR v = '' OR v = 'nan' THEN 1 ELSE 0 END) AS nulls
  FROM (SELECT unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v
        FROM (SELECT MAP {'id': id, 'date': date, 'price': CAST(price AS VARCHAR), 'bedrooms': CAST(bedrooms AS VARCHAR),
              'bathrooms': CAST(bathrooms AS VARCHAR), 'sqft_living': CAST(sqft_living AS VARCHAR),
              'sqft_lot': CAST(sqft_lot AS VARCHAR), 'floors': CAST(floors AS VARCHAR),
              'waterfront': CAST(waterfront AS VARCHAR), 'view': CAST(view AS VARCHAR),
              'condition': CAST(condition AS VARCHAR), 'grade': CAST(grade AS VARCHAR),
              'sqft_above': CAST(sqft_above AS VARCHAR), 'sqft_basement': CAST(sqft_basement AS VARCHAR),
              'yr_built': CAST(yr_built AS VARCHAR), 'yr_renovated': CAST(yr_renovated AS VARCHAR),
              'zipcode': zipcode, 'lat': CAST(lat AS VARCHAR), 'long': CAST(long AS VARCHAR),
              'sqft_living15': CAST(sqft_living15 AS VARCHAR), 'sqft_lot15': CAST(sqft_lot15 AS VARCHAR)} AS m FROM houses))
  GROUP BY k
)
SELECT table_name, "column", rows, CAST(nulls AS BIGINT) AS nulls FROM t
UNION ALL SELECT table_name, "column", rows, CAST(nulls AS BIGINT) FROM f
UNION ALL SELECT table_name, "column", rows, CAST(nulls AS BIGINT) FROM x
UNION ALL SELECT table_name, "column", rows, CAST(nulls AS BIGINT) FROM h
