WITH numbered AS (
    SELECT *, trim(i, ' ') AS stripped, regexp_full_match(stripped, '[+-]?[0-9]+') AS is_integer,
        CASE WHEN is_integer THEN TRY_CAST(stripped AS BIGINT) END AS id_number
    FROM ledger_payees
)
SELECT set_id, i, source, supplier_name, id_number,
    CASE
        WHEN coalesce(stripped, '') = '' THEN 'missing'
        WHEN NOT is_integer THEN 'not_integer'
        WHEN id_number IS NULL THEN 'out_of_range'
        WHEN count(*) OVER (PARTITION BY set_id, id_number) > 1 THEN 'repeated'
        ELSE 'ok'
    END AS id_status
FROM numbered
