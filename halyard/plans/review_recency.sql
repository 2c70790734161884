WITH r AS (SELECT DISTINCT review_id, date FROM reviews),
d AS (SELECT review_id, DATE '2015-01-01' - TRY_CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS days FROM r)
SELECT review_id, CAST(trunc(days / 30.436875) AS INTEGER) AS months,
       round_even(CAST(trunc(days / 30.436875) AS INTEGER) / 12.0, 0) AS years
FROM d
