WITH p AS (SELECT DISTINCT user_id, song_id FROM listens),
n AS (SELECT song_id, count(*) AS n FROM p GROUP BY song_id),
s AS (
  SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS shared
  FROM p a JOIN p b ON a.user_id = b.user_id AND a.song_id <> b.song_id GROUP BY 1, 2
),
sim AS (
  SELECT s.song_a, s.song_b, s.shared, s.shared / (na.n + nb.n - s.shared) AS similarity
  FROM s JOIN n na ON na.song_id = s.song_a JOIN n nb ON nb.song_id = s.song_b
),
h AS (SELECT user_id, count(*) AS hn FROM p GROUP BY user_id),
sc AS (
  SELECT p.user_id, sim.song_b AS song_id, sum(sim.similarity) / any_value(h.hn) AS score
  FROM p JOIN sim ON sim.song_a = p.song_id JOIN h ON h.user_id = p.user_id
  GROUP BY 1, 2
),
c AS (
  SELECT * FROM sc WHERE score > 0 AND NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = sc.user_id AND p.song_id = sc.song_id)
)
SELECT user_id, rank, song_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, song_id) AS INTEGER) AS rank FROM c
) WHERE rank <= 10
