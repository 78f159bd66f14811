-- Groups of two or more distinct reviews carrying exactly the same non-blank text.
WITH r AS (
  SELECT DISTINCT ON (review_id) * FROM reviews
  WHERE review_text IS NOT NULL AND NOT regexp_full_match(review_text, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
)
SELECT min(review_id) AS first_review_id, count(*) AS copies, count(DISTINCT reviewer_id) AS reviewers,
       count(DISTINCT item_id) AS items, CAST(length(review_text) AS INTEGER) AS text_chars
FROM r GROUP BY review_text HAVING count(*) >= 2
