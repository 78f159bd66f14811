-- Current votes of every distinct review: its latest valid crawled snapshot, else its archived votes.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
s AS (
  SELECT DISTINCT ON (snapshot_id) * FROM vote_snapshots
  WHERE helpful_votes IS NOT NULL AND total_votes IS NOT NULL
),
latest AS (
  SELECT review_id, helpful_votes, total_votes, observed_at,
         row_number() OVER (PARTITION BY review_id ORDER BY observed_at DESC, ingested_at DESC, snapshot_id DESC) AS rn
  FROM s
)
SELECT r.review_id,
       CASE WHEN l.review_id IS NULL THEN r.votes[1] ELSE l.helpful_votes END AS helpful_votes,
       CASE WHEN l.review_id IS NULL THEN r.votes[2] ELSE l.total_votes END AS total_votes,
       timezone('UTC', l.observed_at) AS as_of,
       CASE WHEN l.review_id IS NULL THEN 'review' ELSE 'snapshot' END AS source
FROM r LEFT JOIN latest l ON l.review_id = r.review_id AND l.rn = 1
