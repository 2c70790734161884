WITH f AS (
  SELECT *, CAST(floor(CRSDepTime / 100) AS INTEGER) AS dh, CAST(floor(CRSArrTime / 100) AS INTEGER) AS ah,
         make_date(Year, Month, DayofMonth) AS d
  FROM flights WHERE Cancelled = 0 AND Diverted = 0
),
p AS (
  SELECT DISTINCT Dest AS airport, make_date(Year, Month, DayofMonth) AS probe_date,
         CAST(floor(CRSArrTime / 100) AS INTEGER) AS hour
  FROM flights WHERE DayofMonth = 15
),
w AS (SELECT p.airport AS pa, p.probe_date, p.hour AS ph, f.* FROM p JOIN f
      ON f.d > p.probe_date - INTERVAL 7 DAY AND f.d <= p.probe_date),
a AS (SELECT pa, probe_date, ph, Dest AS airport, ah AS hour, avg(DepDelay) AS dep FROM w GROUP BY ALL),
b AS (SELECT pa, probe_date, ph, Origin AS airport, dh AS hour, avg(ArrDelay) AS arr FROM w GROUP BY ALL),
n AS (SELECT a.*, b.arr FROM a JOIN b USING (pa, probe_date, ph, airport, hour)
      WHERE a.dep IS NOT NULL AND b.arr IS NOT NULL),
l AS (SELECT DISTINCT pa, probe_date, ph, Origin, dh FROM w WHERE Dest = pa AND ah = ph),
r AS (
  SELECT l.pa AS airport, l.probe_date, l.ph AS hour, count(*) AS links, avg(n.dep) AS dep, avg(n.arr) AS arr
  FROM l JOIN n ON l.pa = n.pa AND l.probe_date = n.probe_date AND l.ph = n.ph
               AND l.Origin = n.airport AND l.dh = n.hour
  GROUP BY 1, 2, 3
)
SELECT airport, probe_date, hour, 7 AS days, 'dep' AS kind, links, dep AS value FROM r
UNION ALL
SELECT airport, probe_date, hour, 7, 'arr', links, arr FROM r
