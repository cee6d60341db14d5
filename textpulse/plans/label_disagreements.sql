-- Posts whose one-per-annotator votes hold at least two distinct labels.
WITH clean AS (
  SELECT post_id, annotator_id, labeled_at, lower(trim(label)) AS label
  FROM post_labels
  WHERE lower(trim(label)) IN ('positive', 'negative', 'neutral')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id, annotator_id ORDER BY labeled_at DESC, label ASC) AS rn
  FROM clean
)
SELECT post_id, list_sort(list_distinct(list(label))) AS labels, count(*) AS votes
FROM ranked WHERE rn = 1
GROUP BY post_id
HAVING count(DISTINCT label) >= 2
