WITH cells AS (
    SELECT nullif(source_string, '') AS a, nullif(matched_string, '') AS b,
        unnest([source_string, matched_string]) AS name
    FROM pair_exports
), counted AS (
    SELECT *, len({{shared/words: name}}) AS words, count(*) OVER (PARTITION BY name) AS occurrences FROM cells
)
SELECT a AS source_string, b AS matched_string,
    first(name ORDER BY words, occurrences DESC, length(name), name) FILTER (words > 0) AS suggested_new_name
FROM counted
WHERE coalesce(a, b) IS NOT NULL
GROUP BY a, b
