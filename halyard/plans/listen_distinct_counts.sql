SELECT 'users' AS kind, 0 AS rank, CAST(NULL AS VARCHAR) AS value, count(DISTINCT user_id) AS count FROM listens
UNION ALL
SELECT 'songs', 0, NULL, count(DISTINCT song_id) FROM listens
UNION ALL
SELECT 'top_song', rank, song_id, count FROM (
  SELECT song_id, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, song_id) AS INTEGER) AS rank
  FROM listens GROUP BY song_id
) WHERE rank <= 10
