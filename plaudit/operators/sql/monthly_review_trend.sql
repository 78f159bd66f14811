-- Per UTC calendar month of review date: reviews, voted, kept, helpful-labelled and mean rating.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews WHERE unix_review_time IS NOT NULL),
v AS (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(unix_review_time / 86400) AS INTEGER), '%Y-%m') AS month,
         overall, votes[2] AS tv,
         CASE WHEN votes[1] IS NOT NULL AND votes[2] IS NOT NULL AND votes[2] > 0
              THEN votes[1]::DOUBLE / votes[2] ELSE 0.0 END AS share
  FROM r
)
SELECT month, count(*) AS reviews, count(*) FILTER (WHERE tv >= 1) AS voted,
       count(*) FILTER (WHERE tv >= 10) AS kept,
       count(*) FILTER (WHERE tv >= 10 AND share >= 0.85) AS helpful,
       avg(overall) AS mean_rating
FROM v GROUP BY month
