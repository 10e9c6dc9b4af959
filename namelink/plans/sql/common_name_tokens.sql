WITH split AS (SELECT records, {{shared/words: name}} AS words FROM {{shared/names}})
SELECT token, count(*) AS names, CAST(sum(records) AS BIGINT) AS records,
    count(*) FILTER (token = words[-1]) AS as_last,
    count(*) / (SELECT count(*) FROM split) AS name_share
FROM split, unnest(list_distinct(words)) AS tokens(token)
GROUP BY token
HAVING count(*) > 1
