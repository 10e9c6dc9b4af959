-- The scores of those rows (a, b) of the table pairs that may reach the threshold $1.
WITH split AS (
    SELECT a, b, list_sort({{shared/words: a}}) AS words_a, list_sort({{shared/words: b}}) AS words_b FROM pairs
), sets AS (
    SELECT *, list_sort(list_intersect(words_a, words_b)) AS shared,
        list_sort(list_distinct(list_filter(words_a, lambda word: NOT list_contains(words_b, word)))) AS only_a,
        list_sort(list_distinct(list_filter(words_b, lambda word: NOT list_contains(words_a, word)))) AS only_b
    FROM split
), by_words AS MATERIALIZED (
    SELECT a, b, kind, coalesce(array_to_string(x, ' '), '') AS x, coalesce(array_to_string(y, ' '), '') AS y
    FROM (
        SELECT a, b, 'sort' AS kind, words_a AS x, words_b AS y FROM sets
        UNION ALL
        SELECT a, b, 'set', unnest([shared || only_a, shared, shared]),
            unnest([shared || only_b, shared || only_a, shared || only_b])
        FROM sets
        WHERE len(words_a) > 0 AND len(words_b) > 0
    )
), hopeful AS MATERIALIZED (
    SELECT a, b, max(ratio) FILTER (kind = 'sort') AS sort_score,
        coalesce(max(ratio) FILTER (kind = 'set'), 0) AS set_score
    FROM {{shared/ratios: by_words}}
    GROUP BY a, b
    HAVING 0.4 * (sort_score + set_score) + 20.001 >= $1
), slid AS MATERIALIZED (
    SELECT a, b, x, longer[greatest(start, 0) + 1 : start + length(x)] AS y
    FROM (SELECT a, b, unnest([a, b]) AS x, unnest([b, a]) AS longer FROM hopeful),
        unnest(range(1 - length(x), length(longer))) AS starts(start)
    WHERE length(x) BETWEEN 1 AND length(longer) AND a <> b
), inside AS MATERIALIZED (
    SELECT a, b, max(ratio) AS ratio FROM {{shared/ratios: slid WHERE length(y) = length(x)}} GROUP BY a, b
), overhanging AS MATERIALIZED (
    -- Only an overhang that covers enough can beat the best place inside.
    SELECT a, b, x, y FROM slid JOIN inside USING (a, b)
    WHERE length(y) < length(x) AND 200 * length(y) / length(x || y) > ratio
), fits AS (
    SELECT a, b, max(ratio) AS best_ratio
    FROM (FROM inside UNION ALL SELECT a, b, ratio FROM {{shared/ratios: overhanging}})
    GROUP BY a, b
)
SELECT a, b, sort_score, set_score, coalesce(best_ratio, IF(a = b, 100, 0)) AS partial_score,
    round(0.4 * sort_score + 0.4 * set_score + 0.2 * partial_score, 6) AS score
FROM hopeful LEFT JOIN fits USING (a, b)
