SELECT id, zipcode, CASE WHEN regexp_full_match(zipcode, '[0-9]+') THEN TRY_CAST(zipcode AS INTEGER) END AS zipcode_num,
       TRY_CAST(TRY_STRPTIME(substr(date, 1, 8), '%Y%m%d') AS DATE) AS sale_date, price, yr_renovated > 0 AS renovated
FROM houses
