WITH f AS (
  SELECT *, CAST(floor(CRSDepTime / 100) AS INTEGER) AS dh, CAST(floor(CRSArrTime / 100) AS INTEGER) AS ah
  FROM flights WHERE Cancelled = 0 AND Diverted = 0
),
a AS (SELECT Dest AS airport, ah AS hour, avg(DepDelay) AS dep FROM f GROUP BY 1, 2),
b AS (SELECT Origin AS airport, dh AS hour, avg(ArrDelay) AS arr FROM f GROUP BY 1, 2),
n AS (SELECT a.airport, a.hour, a.dep, b.arr FROM a JOIN b USING (airport, hour)
      WHERE a.dep IS NOT NULL AND b.arr IS NOT NULL),
l AS (SELECT DISTINCT Origin, Dest, dh, ah FROM f),
s AS (
  SELECT l.Dest, l.ah AS arr_hour, avg(u.dep + u.arr) AS up_total
  FROM l JOIN n u ON l.Origin = u.airport AND l.dh = u.hour
         JOIN n d ON l.Dest = d.airport AND l.ah = d.hour
  GROUP BY 1, 2
)
SELECT x.UniqueCarrier, x.FlightNum, x.Year, x.Month, x.DayofMonth, x.Origin, x.Dest, x.CRSArrTime,
       x.ArrDelay, coalesce(s.up_total, 0) AS upstream_total
FROM flights x LEFT JOIN s ON x.Dest = s.Dest AND CAST(floor(x.CRSArrTime / 100) AS INTEGER) = s.arr_hour
