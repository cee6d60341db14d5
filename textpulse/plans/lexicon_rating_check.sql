-- Lexicon rows failing a check against their ratings, with the first issue.
SELECT token, valence, issue FROM (
  SELECT token, CAST(valence AS DOUBLE) AS valence,
    CASE
      WHEN valence IS NULL THEN 'no_valence'
      WHEN ratings IS NULL OR len(ratings) = 0 THEN 'no_ratings'
      WHEN len(ratings) <> 10 OR len(list_filter(ratings, lambda x: x IS NULL OR x < -4 OR x > 4)) > 0 THEN 'bad_ratings'
      WHEN abs(valence - list_sum(ratings) / len(ratings)) > 0.1 THEN 'mean_mismatch'
    END AS issue
  FROM lexicon_entries
) t WHERE issue IS NOT NULL
