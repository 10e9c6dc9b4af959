-- The pairs of the table records (i, name, source, block): rank, cut to 100, then keep later partners.
WITH probes AS MATERIALIZED (SELECT DISTINCT name FROM records), choices AS (FROM probes),
ranked AS (
    SELECT a, b, score, i, block
    FROM {{shared/links: 85}} JOIN records ON name = b
    QUALIFY row_number() OVER (PARTITION BY block, a ORDER BY score DESC, i) <= 100
)
SELECT records.block, records.i AS source_id, ranked.i AS matched_id, a AS source_string, b AS matched_string,
    score AS similarity_score, source, 'pending' AS validation_status
FROM records JOIN ranked ON name = a AND records.block IS NOT DISTINCT FROM ranked.block AND records.i < ranked.i
