-- Mean writing-style counts of distinct reviews for each star rating.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, overall, coalesce(review_text, '') AS t FROM reviews)
SELECT overall AS rating, count(*) AS reviews,
       avg(len(regexp_extract_all(t, '[.?!]')) + 1) AS mean_sentence_cnt,
       avg(len(regexp_extract_all(t, ' ')) + 1) AS mean_word_cnt,
       avg(len(regexp_extract_all(t, '!'))) AS mean_punctuation_cnt,
       avg(len(regexp_extract_all(t, '[A-Z]'))) AS mean_capital_cnt,
       avg(len(regexp_extract_all(t, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][A-Z]{2,}'))) AS mean_upper_word_cnt
FROM r GROUP BY overall
