SELECT 'dep' AS source, UniqueCarrier, FlightNum, Origin, Dest, ArrDelay AS actual, DepDelay AS predicted
FROM flights WHERE ArrDelay IS NOT NULL AND DepDelay IS NOT NULL
UNION ALL
SELECT 'dep_plus_taxi', UniqueCarrier, FlightNum, Origin, Dest, ArrDelay, DepDelay + TaxiOut
FROM flights WHERE ArrDelay IS NOT NULL AND DepDelay IS NOT NULL
