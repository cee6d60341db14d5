-- Agreement of each annotator with the majority on posts with two or more votes.
WITH clean AS (
  SELECT post_id, annotator_id, labeled_at, lower(trim(label)) AS label
  FROM post_labels
  WHERE lower(trim(label)) IN ('positive', 'negative', 'neutral')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id, annotator_id ORDER BY labeled_at DESC, label ASC) AS rn
  FROM clean
), votes AS (
  SELECT post_id, annotator_id, label FROM ranked WHERE rn = 1
), counts AS (
  SELECT post_id, label, count(*) AS n FROM votes GROUP BY post_id, label
), per_post AS (
  SELECT post_id, sum(n) AS votes, max(n) AS top FROM counts GROUP BY post_id
), majority AS (
  SELECT p.post_id, min(c.label) AS majority
  FROM per_post p JOIN counts c ON c.post_id = p.post_id AND c.n = p.top
  WHERE p.votes >= 2
  GROUP BY p.post_id
  HAVING count(*) = 1
)
SELECT v.annotator_id, count(*) AS votes, avg(CASE WHEN v.label = m.majority THEN 1.0 ELSE 0.0 END) AS agreement
FROM votes v JOIN majority m ON m.post_id = v.post_id
GROUP BY v.annotator_id
