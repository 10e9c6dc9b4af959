SELECT *, coalesce(normalized_name, nullif({{shared/cleaned: supplier_name}}, '')) AS name,
    {{shared/amount: spend}} AS amount
FROM supplier_records
