SELECT source_string, matched_string, partial_score FROM {{shared/exported_scores}}
