WITH RECURSIVE
-- include: customer_candidates
, keyed AS (SELECT staging_id, email, phone FROM enriched),
edges AS (
  SELECT a.staging_id AS src, b.staging_id AS dst FROM keyed a JOIN keyed b ON a.email = b.email
  UNION SELECT a.staging_id, b.staging_id FROM keyed a JOIN keyed b ON a.phone = b.phone),
reach(node, comp) AS (
  SELECT staging_id, staging_id FROM keyed
  UNION SELECT e.dst, r.comp FROM reach r JOIN edges e ON r.node = e.src),
cl AS (SELECT node AS staging_id, min(comp) AS cluster_id FROM reach GROUP BY node)
SELECT staging_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM cl
