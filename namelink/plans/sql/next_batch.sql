SELECT i, row_number() OVER (ORDER BY i) - 1 AS batch_position, name AS normalized_name, source
FROM {{shared/records}}
WHERE coalesce(i > {{shared/cursor}}, true)
QUALIFY batch_position < 200000
