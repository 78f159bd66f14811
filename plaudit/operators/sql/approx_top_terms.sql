-- Word tokens making up at least a thousandth of all token occurrences, with exact counts.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, coalesce(review_text, '') AS text FROM reviews),
t AS (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM r),
c AS (SELECT term, count(*) AS approx_count FROM t GROUP BY term)
SELECT term, approx_count FROM c WHERE approx_count >= 0.001 * (SELECT sum(approx_count) FROM c)
