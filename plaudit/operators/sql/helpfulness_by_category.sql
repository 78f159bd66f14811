-- Per category: distinct reviews, voted, kept (10+ votes), helpful-labelled, shares and mean rating.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
v AS (
  SELECT category, overall, votes[2] AS tv,
         CASE WHEN votes[1] IS NOT NULL AND votes[2] IS NOT NULL AND votes[2] > 0
              THEN votes[1]::DOUBLE / votes[2] ELSE 0.0 END AS share
  FROM r
)
SELECT category, count(*) AS reviews,
       count(*) FILTER (WHERE tv >= 1) AS voted,
       count(*) FILTER (WHERE tv >= 10) AS kept,
       count(*) FILTER (WHERE tv >= 10 AND share >= 0.85) AS helpful,
       CASE WHEN count(*) FILTER (WHERE tv >= 10) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE tv >= 10 AND share >= 0.85))::DOUBLE / count(*) FILTER (WHERE tv >= 10) END AS helpful_share,
       avg(share) FILTER (WHERE tv >= 10) AS mean_helpfulness,
       avg(overall) AS mean_rating
FROM v GROUP BY category
