-- Distinct reviews per bucket of total votes, with the mean helpful share of each bucket.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
v AS (
  SELECT CASE WHEN votes[2] IS NULL THEN 'none' WHEN votes[2] <= 0 THEN '0' WHEN votes[2] = 1 THEN '1'
              WHEN votes[2] <= 4 THEN '2-4' WHEN votes[2] <= 9 THEN '5-9' WHEN votes[2] <= 19 THEN '10-19'
              WHEN votes[2] <= 49 THEN '20-49' WHEN votes[2] <= 99 THEN '50-99' ELSE '100+' END AS bucket,
         CASE WHEN votes[1] IS NOT NULL AND votes[2] IS NOT NULL AND votes[2] > 0
              THEN votes[1]::DOUBLE / votes[2] ELSE 0.0 END AS share
  FROM r
),
b AS (SELECT * FROM (VALUES ('none'), ('0'), ('1'), ('2-4'), ('5-9'), ('10-19'), ('20-49'), ('50-99'), ('100+')) t(bucket))
SELECT b.bucket, count(v.bucket) AS reviews,
       CASE WHEN b.bucket IN ('none', '0') THEN NULL ELSE avg(v.share) END AS mean_helpfulness
FROM b LEFT JOIN v USING (bucket)
GROUP BY b.bucket
