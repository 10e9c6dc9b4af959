WITH RECURSIVE links AS MATERIALIZED {{shared/name_links: 85}},
reachable(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT reachable.a, links.b FROM reachable JOIN links ON links.a = reachable.b
), clusters AS (
    SELECT a, min(first_id) AS lowest, sum(records) AS size FROM reachable JOIN {{shared/names}} ON name = b GROUP BY a
)
SELECT i, coalesce(lowest, i) AS cluster_id, CAST(coalesce(size, 1) AS BIGINT) AS cluster_size
FROM {{shared/records}} LEFT JOIN clusters ON a = name
