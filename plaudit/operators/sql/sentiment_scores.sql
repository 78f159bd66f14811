-- Negative, neutral, positive and compound sentiment of each distinct review.
WITH r AS (SELECT DISTINCT ON (review_id) review_id, coalesce(review_text, '') AS t FROM reviews),
lex AS (SELECT lower(token) AS k, avg(valence) AS valence FROM lexicon GROUP BY 1),
split AS (
  SELECT review_id, t,
         regexp_extract_all(t, '[^\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS toks
  FROM r
),
toks AS (SELECT review_id, t, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM split),
m AS (
  SELECT review_id, t, pos, tok, coalesce(a.valence, b.valence) AS x,
         coalesce(c.kind, d.kind) AS kind, coalesce(c.weight, d.weight) AS w
  FROM (SELECT *, lower(tok) AS k1, lower(regexp_replace(tok, '^[.,!?;:"''()]+|[.,!?;:"''()]+$', '', 'g')) AS k2 FROM toks)
  LEFT JOIN lex a ON a.k = k1 LEFT JOIN lex b ON b.k = k2
  LEFT JOIN modifiers c ON lower(c.token) = k1 LEFT JOIN modifiers d ON lower(d.token) = k2
),
near AS (
  SELECT e.review_id, e.pos, coalesce(sum(p.w) FILTER (p.kind IN ('booster', 'dampener')), 0) AS b,
         coalesce(product(p.w) FILTER (p.kind = 'negation'), 1) AS n
  FROM m e JOIN m p ON p.review_id = e.review_id AND p.pos BETWEEN e.pos - 3 AND e.pos - 1
  WHERE e.x IS NOT NULL AND p.kind IS NOT NULL GROUP BY ALL
),
turn AS (
  SELECT e.review_id, e.pos, arg_max(p.w, p.pos) AS k
  FROM m e JOIN m p ON p.review_id = e.review_id AND p.pos < e.pos AND p.kind = 'contrast'
  WHERE e.x IS NOT NULL GROUP BY ALL
),
v AS (
  SELECT m.review_id, round((x + sign(x) * (coalesce(b, 0)
           + CASE WHEN regexp_matches(tok, '[A-Z]') AND NOT regexp_matches(tok, '[a-z]') AND regexp_matches(t, '[a-z]') THEN 0.733 ELSE 0 END))
         * coalesce(n, 1) * coalesce(k, 1), 6) AS v
  FROM m LEFT JOIN near USING (review_id, pos) LEFT JOIN turn USING (review_id, pos)
),
sums AS (
  SELECT review_id, round(coalesce(sum(v), 0), 6) AS s, coalesce(sum(v + 1) FILTER (v > 0), 0) AS p,
         coalesce(sum(1 - v) FILTER (v < 0), 0) AS n, count(*) FILTER (coalesce(v, 0) = 0) AS u
  FROM v GROUP BY review_id
),
pushed AS (
  SELECT review_id, p, n, u, p + n + u AS total,
         s + 0.292 * sign(s) * least(4, length(t) - length(replace(t, '!', ''))) AS s
  FROM r LEFT JOIN sums USING (review_id)
)
SELECT review_id, coalesce(n / total, 0.0) AS neg, coalesce(u / total, 0.0) AS neu, coalesce(p / total, 0.0) AS pos,
       coalesce(s / sqrt(s * s + 15), 0.0) AS compound
FROM pushed
