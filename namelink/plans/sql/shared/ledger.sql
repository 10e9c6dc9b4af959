SELECT *, nullif({{shared/cleaned: supplier_name}}, '') AS name FROM ledger_payees
