-- Mean per-sentence style ratios of kept reviews (10+ votes), by helpfulness label (threshold 0.85).
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
v AS (
  SELECT review_id, votes[2] AS total,
         CASE WHEN votes[1] IS NOT NULL AND votes[2] IS NOT NULL AND votes[2] > 0
              THEN votes[1]::DOUBLE / votes[2] ELSE 0.0 END AS share,
         coalesce(review_text, '') AS t
  FROM r
),
s AS (
  SELECT total, share,
         len(regexp_extract_all(t, '[.?!]')) + 1 AS sc,
         len(regexp_extract_all(t, ' ')) + 1 AS wc,
         len(regexp_extract_all(t, '!')) AS pc,
         len(regexp_extract_all(t, '[A-Z]')) AS cc,
         len(regexp_extract_all(t, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][A-Z]{2,}')) AS uc
  FROM v
)
SELECT CAST(CASE WHEN share >= 0.85 THEN 1 ELSE 0 END AS INTEGER) AS label,
       count(*) AS reviews,
       avg(wc::DOUBLE / sc) AS avg_word_cnt,
       avg(pc::DOUBLE / sc) AS avg_punc_cnt,
       avg(cc::DOUBLE / sc) AS avg_capital_cnt,
       avg(uc::DOUBLE / sc) AS avg_upper_cnt
FROM s
WHERE total >= 10
GROUP BY 1
