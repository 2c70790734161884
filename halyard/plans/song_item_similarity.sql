WITH p AS (SELECT DISTINCT user_id, song_id FROM listens),
n AS (SELECT song_id, count(*) AS n FROM p GROUP BY song_id),
s AS (
  SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS shared
  FROM p a JOIN p b ON a.user_id = b.user_id AND a.song_id <> b.song_id GROUP BY 1, 2
),
sim AS (
  SELECT s.song_a, s.song_b, s.shared, s.shared / (na.n + nb.n - s.shared) AS similarity
  FROM s JOIN n na ON na.song_id = s.song_a JOIN n nb ON nb.song_id = s.song_b
)
SELECT * FROM sim
