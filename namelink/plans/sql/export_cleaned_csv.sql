SELECT i, nullif(source, '') AS source, nullif(supplier_name, '') AS supplier_name, nullif(category, '') AS category,
    nullif(spend, '') AS spend, nullif(name, '') AS normalized_name
FROM {{shared/records}}
