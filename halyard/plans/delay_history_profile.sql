WITH f AS (SELECT * FROM flights WHERE Cancelled = 0 AND Diverted = 0),
d AS (SELECT Month, DayofMonth, avg(ArrDelay) AS a, avg(DepDelay) AS b FROM f GROUP BY 1, 2),
c AS (SELECT UniqueCarrier, avg(ArrDelay) AS a, avg(WeatherDelay) AS w, avg(NASDelay) AS n FROM f GROUP BY 1),
r AS (SELECT Origin, Dest, avg(ArrDelay) AS a, avg(LateAircraftDelay) AS l FROM f GROUP BY 1, 2)
SELECT f.UniqueCarrier, f.FlightNum, f.Origin, f.Dest, f.Month, f.DayofMonth, f.ArrDelay,
       coalesce(d.a, 0) AS hist_day_arr, coalesce(d.b, 0) AS hist_day_dep,
       coalesce(c.a, 0) AS hist_carrier_arr, coalesce(c.w, 0) AS hist_carrier_weather,
       coalesce(c.n, 0) AS hist_carrier_nas, coalesce(r.a, 0) AS hist_route_arr,
       coalesce(r.l, 0) AS hist_route_late_aircraft
FROM f
LEFT JOIN d ON f.Month = d.Month AND f.DayofMonth = d.DayofMonth
LEFT JOIN c ON f.UniqueCarrier = c.UniqueCarrier
LEFT JOIN r ON f.Origin = r.Origin AND f.Dest = r.Dest
