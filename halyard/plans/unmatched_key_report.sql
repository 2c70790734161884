WITH uses AS (
  SELECT 'flights.TailNum' AS relation, TailNum AS key FROM flights
  UNION ALL SELECT 'flights.Origin', Origin FROM flights
  UNION ALL SELECT 'flights.Dest', Dest FROM flights
  UNION ALL SELECT 'reviews.business_id', business_id FROM reviews
),
known AS (
  SELECT 'flights.TailNum' AS relation, tailnum AS key FROM planes
  UNION ALL SELECT 'flights.Origin', iata FROM airports
  UNION ALL SELECT 'flights.Dest', iata FROM airports
  UNION ALL SELECT 'reviews.business_id', business_id FROM businesses
)
SELECT relation, count(*) AS rows, count(*) FILTER (coalesce(key, '') = '') AS missing,
  count(*) FILTER (key <> '' AND n IS NULL) AS unmatched,
  count(DISTINCT key) FILTER (key <> '' AND n IS NULL) AS unmatched_keys,
  count(*) FILTER (key <> '' AND n > 1) AS ambiguous
FROM uses LEFT JOIN (SELECT relation, key, count(*) AS n FROM known GROUP BY ALL) USING (relation, key)
GROUP BY relation
