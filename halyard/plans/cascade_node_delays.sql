WITH f AS (
  SELECT *, CAST(floor(CRSDepTime / 100) AS INTEGER) AS dh, CAST(floor(CRSArrTime / 100) AS INTEGER) AS ah
  FROM flights WHERE Cancelled = 0 AND Diverted = 0
),
a AS (SELECT Dest AS airport, ah AS hour, avg(DepDelay) AS dep FROM f GROUP BY 1, 2),
b AS (SELECT Origin AS airport, dh AS hour, avg(ArrDelay) AS arr FROM f GROUP BY 1, 2)
SELECT a.airport, a.hour, a.dep, b.arr FROM a JOIN b ON a.airport = b.airport AND a.hour = b.hour
WHERE a.dep IS NOT NULL AND b.arr IS NOT NULL
