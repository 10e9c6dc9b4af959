SELECT name_a, name_b, score FROM {{similar_name_pairs}}
