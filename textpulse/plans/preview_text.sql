-- Post text cut to 50 code points plus '...' when longer; null text becomes ''.
SELECT id,
       CASE WHEN length(coalesce(text, '')) > 50 THEN substring(text, 1, 50) || '...' ELSE coalesce(text, '') END AS preview
FROM post_records
