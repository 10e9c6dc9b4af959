SELECT i, supplier_name, name AS normalized_name, records.normalized_name IS DISTINCT FROM name AS filled
FROM {{shared/records}} records
