WITH found AS MATERIALIZED {{match_suppliers}},
flagged AS (
    SELECT i, i IN (SELECT unnest([source_id, matched_id]) FROM found) OR matched AS flag FROM supplier_records
)
SELECT count(*) AS total_records, count(*) FILTER (flag) AS processed_records,
    total_records - processed_records AS remaining_records, count(*) FILTER (NOT flag) AS unmatched_records,
    (SELECT count(*) FROM found) AS match_count, max(i) AS last_processed_id
FROM flagged
