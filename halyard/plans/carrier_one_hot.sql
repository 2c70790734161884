SELECT UniqueCarrier AS level, count(*) AS count, CAST(NULL AS DOUBLE) AS mean,
       CAST(NULL AS DOUBLE) AS std_pop, CAST(NULL AS DOUBLE) AS std_samp
FROM flights WHERE UniqueCarrier IS NOT NULL GROUP BY 1
UNION ALL
SELECT '_distance', count(Distance), avg(Distance), stddev_pop(Distance), stddev_samp(Distance) FROM flights
