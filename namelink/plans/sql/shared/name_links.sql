WITH probes AS MATERIALIZED {{shared/names}}, choices AS (FROM probes)
FROM {{shared/links: $1}}
