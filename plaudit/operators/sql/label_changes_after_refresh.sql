-- Reviews whose helpfulness label (null when not kept) differs between archived and refreshed votes.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
s AS (
  SELECT DISTINCT ON (snapshot_id) * FROM vote_snapshots
  WHERE helpful_votes IS NOT NULL AND total_votes IS NOT NULL
),
latest AS (
  SELECT review_id, helpful_votes, total_votes,
         row_number() OVER (PARTITION BY review_id ORDER BY observed_at DESC, ingested_at DESC, snapshot_id DESC) AS rn
  FROM s
),
both_votes AS (
  SELECT r.review_id, r.votes[1] AS oh, r.votes[2] AS ot,
         CASE WHEN l.review_id IS NULL THEN r.votes[1] ELSE l.helpful_votes END AS nh,
         CASE WHEN l.review_id IS NULL THEN r.votes[2] ELSE l.total_votes END AS nt
  FROM r LEFT JOIN latest l ON l.review_id = r.review_id AND l.rn = 1
),
labels AS (
  SELECT review_id, ot AS old_total, nt AS new_total,
         CASE WHEN ot >= 10 THEN CAST(CASE WHEN (CASE WHEN oh IS NOT NULL AND ot > 0 THEN oh::DOUBLE / ot ELSE 0.0 END) >= 0.85 THEN 1 ELSE 0 END AS INTEGER) END AS old_label,
         CASE WHEN nt >= 10 THEN CAST(CASE WHEN (CASE WHEN nh IS NOT NULL AND nt > 0 THEN nh::DOUBLE / nt ELSE 0.0 END) >= 0.85 THEN 1 ELSE 0 END AS INTEGER) END AS new_label
  FROM both_votes
)
SELECT review_id, old_label, new_label, old_total, new_total
FROM labels WHERE old_label IS DISTINCT FROM new_label
