SELECT id AS checkpoint_id, last_processed_id, count(i) AS total_records,
    count(i) FILTER (i <= last_processed_id) AS processed_records,
    100 * count(i) FILTER (i <= last_processed_id) / nullif(count(i), 0) AS percent_done,
    count(i) FILTER (normalized_name IS NULL) AS awaiting_normalization,
    count(i) FILTER (i <= last_processed_id AND loaded_at > saved_at) AS late_records
FROM processing_status LEFT JOIN supplier_records ON true
GROUP BY id, last_processed_id
