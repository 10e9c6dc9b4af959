-- The rows of $1 with the ratio of x and y. Entry k + 1 of the list is the earliest position in y
-- at which a common subsequence of length k can end.
SELECT *, CASE WHEN x = y THEN 100 ELSE 200 * IF(starts_with(y, x), length(x), list_count(list_reduce(
    list_transform(range(length(x)), lambda position: [position + 1]),
    lambda ends, current: list_transform(range(list_count(ends) + 1), lambda k: least(
        ends[k + 1], ends[k] + nullif(strpos(substr(y, ends[k] + 1), substr(x, current[1], 1)), 0)
    )),
    [CAST(0 AS BIGINT)]
)) - 1) / (length(x) + length(y)) END AS ratio
FROM $1
