-- Exact display names of an author that share one lower-cased, trimmed form with another of its names.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews WHERE reviewer_name IS NOT NULL),
names AS (
  SELECT reviewer_id, reviewer_name, lower(trim(reviewer_name)) AS normalised, count(*) AS reviews
  FROM r GROUP BY reviewer_id, reviewer_name
),
forms AS (
  SELECT reviewer_id, normalised, count(*) AS variants FROM names GROUP BY reviewer_id, normalised HAVING count(*) >= 2
)
SELECT n.reviewer_id, n.reviewer_name, n.normalised, n.reviews, f.variants
FROM names n JOIN forms f USING (reviewer_id, normalised)
