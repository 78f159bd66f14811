-- Test-side reviews whose exact non-blank text also appears on the training side.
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
SELECT t.review_id, t.label, count(*) AS train_copies, count(*) FILTER (WHERE tr.label = 1) AS train_positives
FROM kept t JOIN kept tr ON tr.text = t.text AND tr.side = 'train'
WHERE t.side = 'test' AND NOT regexp_full_match(t.text, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
GROUP BY t.review_id, t.label
