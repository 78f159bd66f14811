-- Counts of the top 2500 unigrams, then the top 2500 bigrams, in kept reviews.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
lab AS (
  SELECT review_id, reviewer_id, item_id, category, overall AS rating, coalesce(review_text, '') AS text,
         votes[1] AS helpful_votes, votes[2] AS total_votes,
         CASE WHEN votes[1] IS NOT NULL AND votes[2] IS NOT NULL AND votes[2] > 0
              THEN votes[1]::DOUBLE / votes[2] ELSE 0.0 END AS helpfulness
  FROM r WHERE votes[2] >= 10
),
kept AS (
  SELECT *, CAST(CASE WHEN helpfulness >= 0.85 THEN 1 ELSE 0 END AS INTEGER) AS label,
         CASE WHEN ('0x' || substr(md5('123456:' || review_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.7
              THEN 'train' ELSE 'test' END AS side
  FROM lab
),
t AS (SELECT review_id, regexp_extract_all(lower(text), '[a-z0-9_]+') AS u FROM kept),
g AS (
  SELECT review_id, u,
         CASE WHEN len(u) < 2 THEN []::VARCHAR[] ELSE list_transform(range(1, len(u)), lambda i: u[i] || ' ' || u[i + 1]) END AS b
  FROM t
),
uni AS (SELECT review_id, unnest(u) AS ngram FROM g),
bi AS (SELECT review_id, unnest(b) AS ngram FROM g),
uv AS (SELECT ngram, row_number() OVER (ORDER BY count(*) DESC, ngram) - 1 AS idx FROM uni GROUP BY ngram ORDER BY count(*) DESC, ngram LIMIT 2500),
bv AS (SELECT ngram, row_number() OVER (ORDER BY count(*) DESC, ngram) - 1 AS idx FROM bi GROUP BY ngram ORDER BY count(*) DESC, ngram LIMIT 2500),
nu AS (SELECT count(*) AS n FROM uv)
SELECT review_id, CAST(idx AS INTEGER) AS feature_index, ngram, count(*)::DOUBLE AS count FROM uni JOIN uv USING (ngram) GROUP BY ALL
UNION ALL
SELECT review_id, CAST(idx + (SELECT n FROM nu) AS INTEGER) AS feature_index, ngram, count(*)::DOUBLE AS count FROM bi JOIN bv USING (ngram) GROUP BY ALL
