-- Kept and helpful-labelled reviews for every vote minimum and helpfulness threshold in the grid.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
v AS (
  SELECT votes[2] AS tv,
         CASE WHEN votes[1] IS NOT NULL AND votes[2] IS NOT NULL AND votes[2] > 0
              THEN votes[1]::DOUBLE / votes[2] ELSE 0.0 END AS share
  FROM r
),
g AS (
  SELECT m::INTEGER AS min_votes, t::DOUBLE AS threshold
  FROM (VALUES (1), (5), (10), (20)) a(m), (VALUES (0.5), (0.6), (0.7), (0.8), (0.85), (0.9), (0.95)) b(t)
)
SELECT g.min_votes, g.threshold,
       count(v.tv) AS kept,
       count(v.tv) FILTER (WHERE v.share >= g.threshold) AS positives,
       CASE WHEN count(v.tv) = 0 THEN NULL
            ELSE (count(v.tv) FILTER (WHERE v.share >= g.threshold))::DOUBLE / count(v.tv) END AS positive_share
FROM g LEFT JOIN v ON v.tv >= g.min_votes
GROUP BY g.min_votes, g.threshold
