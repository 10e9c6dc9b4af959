SELECT * FROM {{match_suppliers}} WHERE coalesce(matched_id > {{shared/cursor}}, true)
