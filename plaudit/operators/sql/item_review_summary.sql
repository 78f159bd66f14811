-- Per product: main category, reviews, authors, mean rating, votes and helpful share of kept reviews.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
v AS (
  SELECT *, votes[2] AS tv,
         CASE WHEN votes[1] IS NOT NULL AND votes[2] IS NOT NULL AND votes[2] > 0
              THEN votes[1]::DOUBLE / votes[2] ELSE 0.0 END AS share
  FROM r
),
cats AS (
  SELECT item_id, category,
         row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, category ASC) AS rn
  FROM v GROUP BY item_id, category
)
SELECT v.item_id, any_value(c.category) AS category, count(*) AS reviews, count(DISTINCT reviewer_id) AS reviewers,
       avg(overall) AS mean_rating, count(*) FILTER (WHERE tv >= 1) AS voted,
       coalesce(sum(tv), 0) AS votes,
       count(*) FILTER (WHERE tv >= 10) AS kept,
       CASE WHEN count(*) FILTER (WHERE tv >= 10) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE tv >= 10 AND share >= 0.85))::DOUBLE / count(*) FILTER (WHERE tv >= 10) END AS helpful_share
FROM v JOIN cats c ON c.item_id = v.item_id AND c.rn = 1
GROUP BY v.item_id
