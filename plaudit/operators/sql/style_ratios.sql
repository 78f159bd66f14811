-- Words, exclamation marks, capitals and shouted words per sentence of each distinct review.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, coalesce(review_text, '') AS t FROM reviews),
c AS (
  SELECT review_id,
         (len(regexp_extract_all(t, '[.?!]')) + 1)::DOUBLE AS s,
         (len(regexp_extract_all(t, ' ')) + 1)::DOUBLE AS w,
         len(regexp_extract_all(t, '!'))::DOUBLE AS p,
         len(regexp_extract_all(t, '[A-Z]'))::DOUBLE AS c,
         len(regexp_extract_all(t, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][A-Z]{2,}'))::DOUBLE AS u
  FROM r
)
SELECT review_id, w / s AS avg_word_cnt, p / s AS avg_punc_cnt, c / s AS avg_capital_cnt, u / s AS avg_upper_cnt
FROM c
