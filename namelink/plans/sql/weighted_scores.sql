SELECT source_string, matched_string, score, score >= 85 AS is_match FROM {{shared/exported_scores}}
