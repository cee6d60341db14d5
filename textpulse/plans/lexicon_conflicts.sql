-- Normalized lexicon tokens carrying two or more distinct valences.
WITH rows AS (
  SELECT token AS raw, lower(regexp_replace(token, '^\s+|\s+$', '', 'g')) AS token, CAST(valence AS DOUBLE) AS valence
  FROM lexicon_entries
  WHERE valence IS NOT NULL
)
SELECT token, count(DISTINCT raw) AS variants, list_sort(list_distinct(list(valence))) AS valences,
       max(valence) - min(valence) AS spread
FROM rows WHERE length(token) > 0
GROUP BY token
HAVING count(DISTINCT valence) >= 2
