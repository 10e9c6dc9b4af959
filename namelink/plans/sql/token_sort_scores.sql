SELECT source_string, matched_string, sort_score FROM {{shared/exported_scores}}
