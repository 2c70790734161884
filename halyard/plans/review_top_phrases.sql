WITH r AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_id) = 1),
b AS (SELECT business_id, name, city FROM businesses WHERE open AND coalesce(list_contains(categories, 'Restaurants'), false)),
rr AS (
  SELECT r.review_id, r.business_id, r.user_id, r.stars, TRY_CAST(TRY_STRPTIME(r.date, '%Y-%m-%d') AS DATE) AS review_date,
         r.text, r.votes.funny AS votes_funny, r.votes.useful AS votes_useful, r.votes.cool AS votes_cool, b.name, b.city
  FROM r JOIN b ON r.business_id = b.business_id
),
t AS (SELECT stars, list_filter(string_split(trim(regexp_replace(regexp_replace(lower(text), '[^\p{L}\s]', '', 'g'), '\s+', ' ', 'g')), ' '), lambda x: x <> '') AS w FROM rr),
g AS (
  SELECT stars, 3 AS n, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, len(w) - 1)]) AS phrase FROM t WHERE len(w) >= 3
  UNION ALL
  SELECT stars, 4, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, len(w) - 2)]) FROM t WHERE len(w) >= 4
)
SELECT n, rank, phrase, count FROM (
  SELECT n, phrase, count(*) AS count, CAST(row_number() OVER (PARTITION BY n ORDER BY count(*) DESC, phrase) AS INTEGER) AS rank
  FROM g GROUP BY n, phrase
) WHERE rank <= 30
