-- Term counts of kept reviews over the fitted vocabulary, one row per non-zero entry.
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
toks AS (SELECT review_id, unnest(list_filter(regexp_extract_all(lower(text), '[a-z0-9_]+'), lambda x: x NOT IN ('the', 'a', 'to'))) AS term FROM kept),
stats AS (SELECT term, count(*) AS occurrences, count(DISTINCT review_id) AS reviews FROM toks GROUP BY term),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term) - 1 AS INTEGER) AS term_index, term
  FROM stats WHERE reviews >= 5 ORDER BY occurrences DESC, term LIMIT 5000
)
SELECT review_id, term_index, term, count(*)::DOUBLE AS count
FROM toks JOIN vocab USING (term) GROUP BY review_id, term_index, term
