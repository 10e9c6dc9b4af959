WITH records AS MATERIALIZED (SELECT i, name, source, 0 AS block FROM {{shared/records}})
SELECT * EXCLUDE (block) FROM {{shared/matches}}
