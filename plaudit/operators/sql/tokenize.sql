-- Lower-case word tokens (runs of ASCII letters, digits and underscore) of each distinct review.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, coalesce(review_text, '') AS text FROM reviews)
SELECT review_id, regexp_extract_all(lower(text), '[a-z0-9_]+') AS tokens FROM r
