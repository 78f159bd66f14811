-- Label changes after the vote refresh, by category and month of the review.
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
  SELECT r.review_id, r.category, r.unix_review_time, r.votes[1] AS oh, r.votes[2] AS ot,
         CASE WHEN l.review_id IS NULL THEN r.votes[1] ELSE l.helpful_votes END AS nh,
         CASE WHEN l.review_id IS NULL THEN r.votes[2] ELSE l.total_votes END AS nt
  FROM r LEFT JOIN latest l ON l.review_id = r.review_id AND l.rn = 1
),
labels AS (
  SELECT category, strftime(make_timestamp(unix_review_time * 1000000), '%Y-%m') AS month,
         CASE WHEN ot >= 10 THEN CAST(CASE WHEN (CASE WHEN oh IS NOT NULL AND ot > 0 THEN oh::DOUBLE / ot ELSE 0.0 END) >= 0.85 THEN 1 ELSE 0 END AS INTEGER) END AS old_label,
         CASE WHEN nt >= 10 THEN CAST(CASE WHEN (CASE WHEN nh IS NOT NULL AND nt > 0 THEN nh::DOUBLE / nt ELSE 0.0 END) >= 0.85 THEN 1 ELSE 0 END AS INTEGER) END AS new_label
  FROM both_votes
),
counts AS (
  SELECT category, month, count(*) AS reviews,
         count(*) FILTER (old_label IS NOT NULL OR new_label IS NOT NULL) AS labelled,
         count(*) FILTER (old_label IS NULL AND new_label IS NOT NULL) AS gained,
         count(*) FILTER (old_label IS NOT NULL AND new_label IS NULL) AS lost,
         count(*) FILTER (old_label = 0 AND new_label = 1) AS to_helpful,
         count(*) FILTER (old_label = 1 AND new_label = 0) AS to_other
  FROM labels GROUP BY ALL
)
SELECT *, gained + lost + to_helpful + to_other AS changed,
       CASE WHEN labelled > 0 THEN (gained + lost + to_helpful + to_other) / labelled END AS changed_share
FROM counts
