WITH probes AS MATERIALIZED {{shared/ledger}}, choices AS MATERIALIZED {{shared/names}}
SELECT a AS ledger_name, b AS record_name, score
FROM {{shared/links: 85}}
QUALIFY row_number() OVER (PARTITION BY a ORDER BY score DESC, a <> b, b) = 1
    AND row_number() OVER (PARTITION BY b ORDER BY score DESC, a <> b, a) = 1
