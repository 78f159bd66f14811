-- Number of distinct reviews showing each kind of defect, plus the count of repeated rows.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
f AS (
  SELECT
    count(*) FILTER (WHERE votes IS NULL) AS votes_null,
    count(*) FILTER (WHERE votes IS NOT NULL AND len(votes) < 2) AS votes_short,
    count(*) FILTER (WHERE votes IS NOT NULL AND len(votes) >= 2 AND (votes[1] IS NULL OR votes[2] IS NULL)) AS votes_element_null,
    count(*) FILTER (WHERE votes[1] > votes[2]) AS helpful_above_total,
    count(*) FILTER (WHERE review_text IS NULL) AS text_null,
    count(*) FILTER (WHERE regexp_full_match(review_text, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS text_blank,
    count(*) FILTER (WHERE overall IS NULL) AS rating_null,
    count(*) FILTER (WHERE overall < 1 OR overall > 5) AS rating_out_of_range,
    count(*) FILTER (WHERE unix_review_time IS NULL) AS time_null,
    count(*) FILTER (WHERE unix_review_time IS NOT NULL AND review_time IS NOT NULL
                     AND review_time <> strftime(DATE '1970-01-01' + CAST(floor(unix_review_time / 86400) AS INTEGER), '%m %-d, %Y')) AS review_time_mismatch,
    (SELECT count(*) FROM reviews) - count(*) AS repeated_rows
  FROM r
)
SELECT problem, reviews FROM f
UNPIVOT (reviews FOR problem IN (votes_null, votes_short, votes_element_null, helpful_above_total, text_null,
                                 text_blank, rating_null, rating_out_of_range, time_null, review_time_mismatch,
                                 repeated_rows))
