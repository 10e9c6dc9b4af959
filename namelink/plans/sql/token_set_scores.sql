SELECT source_string, matched_string, set_score FROM {{shared/exported_scores}}
