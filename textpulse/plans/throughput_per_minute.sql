-- Messages and value bytes per topic and UTC minute, over both topics.
SELECT topic, date_trunc('minute', timestamp AT TIME ZONE 'UTC') AS minute, count(*) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes
FROM (
  SELECT topic, timestamp, value FROM post_messages
  UNION ALL
  SELECT topic, timestamp, value FROM scored_messages
) t
GROUP BY 1, 2
