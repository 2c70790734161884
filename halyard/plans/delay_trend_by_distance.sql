WITH d AS (SELECT CAST(Distance AS DOUBLE) AS x, CAST(ArrDelay AS DOUBLE) AS y FROM flights
           WHERE ArrDelay IS NOT NULL AND Distance IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, 0.25 * (max(x) - min(x)) AS h FROM d),
g AS (SELECT CAST(i AS INTEGER) AS grid_index, lo + (hi - lo) * i / 39 AS g, h FROM r, range(40) t(i)),
w AS (SELECT g.grid_index, g.g, d.x, d.y, d.x - g.g AS u,
             CASE WHEN abs(d.x - g.g) / g.h < 1 THEN pow(1 - pow(abs(d.x - g.g) / g.h, 3), 3) ELSE 0 END AS w
      FROM g, d),
s AS (SELECT grid_index, any_value(g) AS distance, sum(w) AS sw, sum(w * u) AS swu, sum(w * u * u) AS swuu,
             sum(w * y) AS swy, sum(w * u * y) AS swuy,
             count(DISTINCT CASE WHEN w > 0 THEN x END) AS nx
      FROM w GROUP BY grid_index)
SELECT grid_index, distance,
       CASE WHEN nx >= 2 AND sw * swuu - swu * swu > 0
            THEN (swy - (sw * swuy - swu * swy) / (sw * swuu - swu * swu) * swu) / sw END AS trend,
       sw AS weight_sum
FROM s
