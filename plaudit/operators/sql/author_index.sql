-- Authors numbered by kept reviews written, most first, ties by id.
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
)
SELECT reviewer_id, count(*) AS reviews,
       CAST(row_number() OVER (ORDER BY count(*) DESC, reviewer_id) - 1 AS DOUBLE) AS author_index
FROM kept GROUP BY reviewer_id
