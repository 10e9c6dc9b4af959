WITH records AS MATERIALIZED (
    SELECT p_partkey AS i, nullif({{shared/cleaned: p_name}}, '') AS name, p_brand AS source, 0 AS block FROM part
)
SELECT * EXCLUDE (block) FROM {{shared/matches}}
