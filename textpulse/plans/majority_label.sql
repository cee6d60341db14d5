-- Latest valid vote per (post, annotator), then the majority per post.
WITH clean AS (
  SELECT post_id, annotator_id, labeled_at, lower(trim(label)) AS label
  FROM post_labels
  WHERE lower(trim(label)) IN ('positive', 'negative', 'neutral')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id, annotator_id ORDER BY labeled_at DESC, label ASC) AS rn
  FROM clean
), votes AS (
  SELECT post_id, label FROM ranked WHERE rn = 1
), counts AS (
  SELECT post_id, label, count(*) AS n FROM votes GROUP BY post_id, label
), per_post AS (
  SELECT post_id, sum(n) AS votes, max(n) AS top FROM counts GROUP BY post_id
)
SELECT p.post_id, CAST(p.votes AS BIGINT) AS votes,
       CASE WHEN count(*) = 1 THEN min(c.label) END AS majority,
       p.top / p.votes AS agreement
FROM per_post p JOIN counts c ON c.post_id = p.post_id AND c.n = p.top
GROUP BY p.post_id, p.votes, p.top
