WITH held AS MATERIALIZED (
    SELECT DISTINCT source, name FROM {{shared/records}} WHERE source IS NOT NULL AND name <> ''
), found AS (
    SELECT a, source, bool_or(a = b) AS exactly
    FROM (SELECT a, b FROM {{shared/name_links: 85}} UNION SELECT name, name FROM held) JOIN held ON name = b
    GROUP BY a, source
)
SELECT held.source AS source_a, others.source AS source_b, count(*) AS names,
    count(*) FILTER (exactly) AS equal_names, count(exactly) AS similar_names
FROM held
JOIN (SELECT DISTINCT source FROM held) others ON others.source <> held.source
LEFT JOIN found ON a = name AND found.source = others.source
GROUP BY held.source, others.source
