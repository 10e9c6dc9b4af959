WITH sets AS (
    SELECT is_approved, list_distinct({{shared/words: a}}) AS words_a, list_distinct({{shared/words: b}}) AS words_b
    FROM {{shared/labelled}}
), evidence AS (
    SELECT is_approved, shared,
        list_filter(words_a || words_b, lambda token: NOT list_contains(shared, token)) AS differing
    FROM (SELECT *, list_sort(list_intersect(words_a, words_b)) AS shared FROM sets)
    WHERE len(shared) > 0 AND len(words_a) = len(shared) + 1 AND len(words_b) = len(shared) + 1
)
SELECT list_min(differing) AS token_a, list_max(differing) AS token_b, count(*) FILTER (is_approved) AS approved,
    count(*) FILTER (NOT is_approved) AS rejected, count(DISTINCT shared) FILTER (is_approved) AS contexts,
    approved / count(*) AS confidence
FROM evidence
GROUP BY token_a, token_b
HAVING approved > 1
