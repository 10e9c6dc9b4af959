WITH pairs AS (
    SELECT DISTINCT source_string AS a, matched_string AS b FROM pair_exports WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT a AS source_string, b AS matched_string, * EXCLUDE (a, b) FROM {{shared/scores: 0}}
