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
  SELECT l.Dest, l.ah AS arr_hour,
         avg(u.dep) AS up_dep, avg(u.arr) AS up_arr, avg(u.dep + u.arr) AS up_total,
         avg(d.dep) AS down_dep, avg(d.arr) AS down_arr, avg(d.dep + d.arr) AS down_total
  FROM l JOIN n u ON l.Origin = u.airport AND l.dh = u.hour
         JOIN n d ON l.Dest = d.airport AND l.ah = d.hour
  GROUP BY 1, 2
),
k AS (
  SELECT row_number() OVER () AS rid, up_dep, up_arr, up_total, down_dep, down_arr, down_total FROM s
  WHERE up_total > -121 AND up_total < 121 AND down_total > -121 AND down_total < 121
),
u AS (UNPIVOT k ON up_dep, up_arr, up_total, down_dep, down_arr, down_total INTO NAME x VALUE v)
SELECT a.x AS x, b.x AS y, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
            THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS r
FROM u a JOIN u b ON a.rid = b.rid AND a.x <> b.x
GROUP BY a.x, b.x
