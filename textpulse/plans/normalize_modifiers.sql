-- One kind per modifier word; negator beats booster beats dampener.
WITH clean AS (
  SELECT lower(regexp_replace(token, '^\s+|\s+$', '', 'g')) AS token,
         lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind
  FROM word_modifiers
)
SELECT token,
       CASE min(CASE kind WHEN 'negator' THEN 1 WHEN 'booster' THEN 2 ELSE 3 END)
         WHEN 1 THEN 'negator' WHEN 2 THEN 'booster' ELSE 'dampener' END AS kind
FROM clean
WHERE length(token) > 0 AND kind IN ('booster', 'dampener', 'negator')
GROUP BY token
