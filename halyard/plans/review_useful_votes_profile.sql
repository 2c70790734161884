WITH r AS (SELECT DISTINCT ON (review_id) review_id, stars, date, votes FROM reviews)
SELECT stars, CAST(year(TRY_STRPTIME(date, '%Y-%m-%d')) AS INTEGER) AS year, count(*) AS reviews,
       avg(votes.useful) AS mean_useful, avg(votes.funny) AS mean_funny, avg(votes.cool) AS mean_cool
FROM r GROUP BY 1, 2
