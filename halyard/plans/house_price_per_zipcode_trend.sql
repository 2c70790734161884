SELECT zipcode, CAST(date_trunc('month', TRY_STRPTIME(substr(date, 1, 8), '%Y%m%d')) AS DATE) AS month,
       count(*) AS sales, median(price) FILTER (WHERE NOT isnan(price)) AS median_price
FROM houses GROUP BY 1, 2
