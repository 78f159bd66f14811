-- Reviews with 10 or more votes, labelled 1 when at least 85% of the votes call them helpful.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
v AS (
  SELECT *, votes[1] AS h, votes[2] AS tv,
         CASE WHEN votes[1] IS NOT NULL AND votes[2] IS NOT NULL AND votes[2] > 0
              THEN votes[1]::DOUBLE / votes[2] ELSE 0.0 END AS share
  FROM r
)
SELECT review_id, reviewer_id, item_id, category, overall AS rating, coalesce(review_text, '') AS text,
       unix_review_time AS review_time, h AS helpful_votes, tv AS total_votes, share AS helpfulness,
       CAST(CASE WHEN share >= 0.85 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM v
WHERE tv >= 10
