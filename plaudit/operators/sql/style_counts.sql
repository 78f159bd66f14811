-- Rating flag and five writing-style counts of each distinct review.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, overall, coalesce(review_text, '') AS t FROM reviews)
SELECT review_id,
       CAST(CASE WHEN overall >= 4 THEN 1 ELSE 0 END AS INTEGER) AS rating_flag,
       (len(regexp_extract_all(t, '[.?!]')) + 1)::DOUBLE AS sentence_cnt,
       (len(regexp_extract_all(t, ' ')) + 1)::DOUBLE AS word_cnt,
       len(regexp_extract_all(t, '!'))::DOUBLE AS punctuation_cnt,
       len(regexp_extract_all(t, '[A-Z]'))::DOUBLE AS capital_cnt,
       len(regexp_extract_all(t, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][A-Z]{2,}'))::DOUBLE AS upper_word_cnt
FROM r
