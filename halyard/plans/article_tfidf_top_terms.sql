WITH t AS (SELECT uri, unnest(regexp_split_to_array(lower(text), '\s+')) AS word FROM articles WHERE text IS NOT NULL),
c AS (SELECT uri, word, count(*) AS count FROM t WHERE word <> '' GROUP BY uri, word),
n AS (SELECT count(DISTINCT uri) AS nn FROM c),
f AS (SELECT word, count(*) AS df FROM c GROUP BY word),
w AS (SELECT c.uri, c.word, c.count, c.count * ln(n.nn / f.df) AS tfidf FROM c JOIN f USING (word), n)
SELECT uri, rank, word, count, tfidf FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY uri ORDER BY tfidf DESC, word) AS INTEGER) AS rank FROM w
) WHERE rank <= 10
