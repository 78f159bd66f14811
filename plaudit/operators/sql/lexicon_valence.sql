-- Matched lexicon words, summed valence and compound score of each distinct review.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, coalesce(review_text, '') AS t FROM reviews),
lex AS (SELECT lower(token) AS k, avg(valence) AS valence FROM lexicon GROUP BY 1),
toks AS (
  SELECT review_id, unnest(regexp_extract_all(t, '[^\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS tok
  FROM r
),
m AS (
  SELECT toks.review_id, coalesce(a.valence, b.valence) AS v
  FROM toks
  LEFT JOIN lex a ON a.k = lower(tok)
  LEFT JOIN lex b ON b.k = lower(regexp_replace(tok, '^[.,!?;:"''()]+|[.,!?;:"''()]+$', '', 'g'))
),
agg AS (SELECT review_id, count(v) AS matched, coalesce(sum(v), 0.0) AS valence_sum FROM m GROUP BY review_id)
SELECT r.review_id, coalesce(matched, 0) AS matched, coalesce(valence_sum, 0.0) AS valence_sum,
       coalesce(valence_sum, 0.0) / sqrt(coalesce(valence_sum, 0.0) * coalesce(valence_sum, 0.0) + 15) AS compound
FROM r LEFT JOIN agg USING (review_id)
