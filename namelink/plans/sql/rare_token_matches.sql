WITH held AS (SELECT name, unnest(list_distinct({{shared/words: name}})) AS token FROM {{shared/names}}),
rare AS (FROM held QUALIFY count(*) OVER (PARTITION BY token) <= 50)
SELECT name_a, name_b, score, CAST(count(*) AS INTEGER) AS rare_tokens
FROM {{similar_name_pairs}}
JOIN rare one ON one.name = name_a
JOIN rare other ON other.name = name_b AND other.token = one.token
GROUP BY name_a, name_b, score
