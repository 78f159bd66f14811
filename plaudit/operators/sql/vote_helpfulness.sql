-- Helpful votes, total votes and helpful share of each distinct review.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews)
SELECT review_id, votes[1] AS helpful_votes, votes[2] AS total_votes,
       CASE WHEN votes[1] IS NOT NULL AND votes[2] IS NOT NULL AND votes[2] > 0
            THEN votes[1]::DOUBLE / votes[2] ELSE 0.0 END AS helpfulness
FROM r
