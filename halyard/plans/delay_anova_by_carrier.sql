WITH r AS (SELECT UniqueCarrier AS g, CAST(ArrDelay AS DOUBLE) AS y FROM flights WHERE ArrDelay IS NOT NULL),
gs AS (SELECT g, count(*) AS n, avg(y) AS m, var_pop(y) * count(*) AS ss FROM r GROUP BY g),
t AS (SELECT sum(n) AS nn, sum(n * m) / sum(n) AS mm, count(*) AS gg FROM gs),
x AS (
  SELECT CAST(any_value(t.gg) - 1 AS BIGINT) AS dfb, CAST(any_value(t.nn) - any_value(t.gg) AS BIGINT) AS dfw,
         sum(gs.n * (gs.m - t.mm) * (gs.m - t.mm)) AS ssb, sum(gs.ss) AS ssw
  FROM gs, t
),
y AS (SELECT *, CASE WHEN dfb > 0 THEN ssb / dfb END AS msb, CASE WHEN dfw > 0 THEN ssw / dfw END AS msw FROM x)
SELECT 'between' AS source, dfb AS df, ssb AS sum_sq, msb AS mean_sq,
       CASE WHEN msw <> 0 THEN msb / msw END AS f FROM y
UNION ALL
SELECT 'within', dfw, ssw, msw, CAST(NULL AS DOUBLE) FROM y
