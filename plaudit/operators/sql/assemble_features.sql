-- Term counts over the fitted vocabulary followed by the ten style numbers, one row per non-zero entry.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
kept AS (
  SELECT review_id, reviewer_id, overall AS rating, coalesce(review_text, '') AS text
  FROM r WHERE votes[2] >= 10
),
toks AS (SELECT review_id, unnest(list_filter(regexp_extract_all(lower(text), '[a-z0-9_]+'), lambda x: x NOT IN ('the', 'a', 'to'))) AS term FROM kept),
stats AS (SELECT term, count(*) AS occurrences, count(DISTINCT review_id) AS reviews FROM toks GROUP BY term),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term) - 1 AS INTEGER) AS term_index, term
  FROM stats WHERE reviews >= 5 ORDER BY occurrences DESC, term LIMIT 5000
),
w AS (SELECT count(*) AS n FROM vocab),
cv AS (SELECT review_id, term_index AS feature_index, count(*)::DOUBLE AS value FROM toks JOIN vocab USING (term) GROUP BY ALL),
c AS (
  SELECT review_id, CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END AS f0,
         (len(regexp_extract_all(text, '[.?!]')) + 1)::DOUBLE AS f1,
         (len(regexp_extract_all(text, ' ')) + 1)::DOUBLE AS f2,
         len(regexp_extract_all(text, '!'))::DOUBLE AS f3,
         len(regexp_extract_all(text, '[A-Z]'))::DOUBLE AS f4,
         len(regexp_extract_all(text, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][A-Z]{2,}'))::DOUBLE AS f5
  FROM kept
),
st AS (SELECT *, f2 / f1 AS f6, f3 / f1 AS f7, f4 / f1 AS f8, f5 / f1 AS f9 FROM c),
st_rows AS (
  SELECT review_id, CAST((SELECT n FROM w) + CAST(substr(j, 2) AS INTEGER) AS INTEGER) AS feature_index, value
  FROM (UNPIVOT st ON f0, f1, f2, f3, f4, f5, f6, f7, f8, f9 INTO NAME j VALUE value)
  WHERE value <> 0
),
asm AS (SELECT * FROM cv UNION ALL SELECT * FROM st_rows)
SELECT review_id, feature_index, value, CAST((SELECT n FROM w) + 10 AS INTEGER) AS width FROM asm
