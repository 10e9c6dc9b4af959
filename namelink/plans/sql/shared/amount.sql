CASE WHEN regexp_full_match(translate($1, '$, ', ''), '-?\d{1,15}(\.\d\d?)?|\(\d{1,15}(\.\d\d?)?\)')
    THEN CAST(translate($1, '()$, ', '-') AS DECIMAL(17, 2))
END
