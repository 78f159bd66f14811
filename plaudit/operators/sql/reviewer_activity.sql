-- Per author: reviews, products, kept and helpful reviews, mean rating, time span and display names.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
v AS (
  SELECT *, votes[2] AS tv,
         CASE WHEN votes[1] IS NOT NULL AND votes[2] IS NOT NULL AND votes[2] > 0
              THEN votes[1]::DOUBLE / votes[2] ELSE 0.0 END AS share
  FROM r
)
SELECT reviewer_id, count(*) AS reviews, count(DISTINCT item_id) AS items,
       count(*) FILTER (WHERE tv >= 10) AS kept,
       count(*) FILTER (WHERE tv >= 10 AND share >= 0.85) AS helpful,
       avg(overall) AS mean_rating,
       min(unix_review_time) AS first_review, max(unix_review_time) AS last_review,
       count(DISTINCT reviewer_name) AS names
FROM v GROUP BY reviewer_id
