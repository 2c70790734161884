WITH f AS (
  SELECT *, CAST(floor(floor(CRSArrTime / 100) / 6) AS INTEGER) AS daypart
  FROM flights WHERE Cancelled = 0 AND Diverted = 0
),
r AS (SELECT Origin, Dest, daypart, avg(ArrDelay) AS ra, avg(DepDelay) AS rd FROM f GROUP BY 1, 2, 3),
g AS (SELECT Dest, daypart, count(*) AS routes, avg(ra) AS route_arr, avg(rd) AS route_dep FROM r GROUP BY 1, 2),
o AS (SELECT Dest, daypart, avg(ArrDelay) AS own_arr, avg(DepDelay) AS own_dep FROM f GROUP BY 1, 2)
SELECT g.Dest, g.daypart, g.routes, g.route_arr, g.route_dep, o.own_arr, o.own_dep
FROM g JOIN o USING (Dest, daypart)
