-- Word tokens of each distinct review without the stop words the, a and to.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, coalesce(review_text, '') AS text FROM reviews)
SELECT review_id, list_filter(regexp_extract_all(lower(text), '[a-z0-9_]+'), lambda x: x NOT IN ('the', 'a', 'to')) AS filtered FROM r
