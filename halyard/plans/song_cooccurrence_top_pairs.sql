WITH pairs AS (SELECT DISTINCT user_id, song_id FROM listens),
shared AS (
  SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS listeners
  FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.song_id < b.song_id
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY listeners DESC, song_a, song_b) AS INTEGER) AS rank, song_a, song_b, listeners
FROM shared
QUALIFY rank <= 10
