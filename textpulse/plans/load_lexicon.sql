-- One mean valence per trimmed, lower-cased lexicon token.
SELECT token, avg(valence) AS valence
FROM (
  SELECT lower(regexp_replace(token, '^\s+|\s+$', '', 'g')) AS token, CAST(valence AS DOUBLE) AS valence
  FROM lexicon_entries
) t
WHERE length(token) > 0 AND valence IS NOT NULL
GROUP BY token
