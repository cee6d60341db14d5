-- Runs of missing offsets inside each partition's offset range.
SELECT partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (
  SELECT partition, "offset", lag("offset") OVER (PARTITION BY partition ORDER BY "offset") AS prev
  FROM post_messages
) t
WHERE "offset" - prev > 1
