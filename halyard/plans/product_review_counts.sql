SELECT 'product' AS kind, name AS value, count(*) AS count FROM product_reviews GROUP BY name
UNION ALL
SELECT 'rating', CAST(rating AS VARCHAR), count(*) FROM product_reviews GROUP BY 2
