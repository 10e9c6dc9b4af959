SELECT i, supplier_name,
    CASE WHEN update_id IS NULL THEN records.normalized_name ELSE latest.normalized_name END AS normalized_name,
    update_id
FROM supplier_records records
LEFT JOIN (FROM name_updates QUALIFY row_number() OVER (PARTITION BY i ORDER BY update_id DESC) = 1) latest USING (i)
