SELECT i, any_value(records.normalized_name) AS original_name,
    first(updates.normalized_name ORDER BY update_id DESC) AS normalized_name,
    max(update_id) AS update_id, count(DISTINCT update_id) AS updates
FROM supplier_records records JOIN name_updates updates USING (i)
GROUP BY i
