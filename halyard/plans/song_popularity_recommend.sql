WITH p AS (SELECT DISTINCT user_id, song_id FROM listens),
pop AS (SELECT song_id, count(*) AS popularity FROM p GROUP BY song_id),
u AS (SELECT DISTINCT user_id FROM p),
c AS (
  SELECT u.user_id, pop.song_id, pop.popularity FROM u, pop
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = u.user_id AND p.song_id = pop.song_id)
)
SELECT user_id, rank, song_id, popularity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY popularity DESC, song_id) AS INTEGER) AS rank FROM c
) WHERE rank <= 10
