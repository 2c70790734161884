SELECT 'UniqueCarrier' AS "column", UniqueCarrier AS value, count(*) AS count FROM flights GROUP BY 2
UNION ALL
SELECT 'CancellationCode', CancellationCode, count(*) FROM flights GROUP BY 2
UNION ALL
SELECT 'TailNum', TailNum, count(*) FROM flights GROUP BY 2
