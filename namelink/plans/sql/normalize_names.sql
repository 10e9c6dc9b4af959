SELECT i, supplier_name, {{shared/cleaned: supplier_name}} AS cleaned_name FROM supplier_records
