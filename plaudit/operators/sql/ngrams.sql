-- Unigrams and space-joined bigrams of each distinct review's tokens.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, regexp_extract_all(lower(coalesce(review_text, '')), '[a-z0-9_]+') AS t FROM reviews)
SELECT review_id, t AS unigrams,
       CASE WHEN len(t) < 2 THEN []::VARCHAR[]
            ELSE list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) END AS bigrams
FROM r
