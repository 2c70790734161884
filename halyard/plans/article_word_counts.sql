WITH t AS (SELECT uri, unnest(regexp_split_to_array(lower(text), '\s+')) AS word FROM articles WHERE text IS NOT NULL)
SELECT uri, word, count(*) AS count FROM t WHERE word <> '' GROUP BY uri, word
