WITH r AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_id) = 1),
b AS (SELECT business_id, name, city FROM businesses WHERE open AND coalesce(list_contains(categories, 'Restaurants'), false)),
rr AS (
  SELECT r.review_id, r.business_id, r.user_id, r.stars, TRY_CAST(TRY_STRPTIME(r.date, '%Y-%m-%d') AS DATE) AS review_date,
         r.text, r.votes.funny AS votes_funny, r.votes.useful AS votes_useful, r.votes.cool AS votes_cool, b.name, b.city
  FROM r JOIN b ON r.business_id = b.business_id
)
SELECT * FROM rr
