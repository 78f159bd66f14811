-- Per label, the twenty filtered terms found in the most kept reviews of that label.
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
toks AS (SELECT DISTINCT review_id, label, unnest(list_filter(regexp_extract_all(lower(text), '[a-z0-9_]+'), lambda x: x NOT IN ('the', 'a', 'to'))) AS term FROM kept),
per AS (SELECT label, term, count(*) AS reviews FROM toks GROUP BY label, term),
sizes AS (SELECT label, count(*) AS n FROM kept GROUP BY label),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY reviews DESC, term) AS rank FROM per)
SELECT ranked.label, CAST(rank AS INTEGER) AS rank, term, reviews, reviews::DOUBLE / n AS share
FROM ranked JOIN sizes USING (label) WHERE rank <= 20
