SELECT name_a, name_b, score, records_a + records_b AS records, one.spend + other.spend AS spend_total,
    row_number() OVER (ORDER BY one.spend + other.spend DESC, score DESC, name_a, name_b) AS queue_position
FROM {{similar_name_pairs}}
JOIN {{shared/names}} one ON one.name = name_a
JOIN {{shared/names}} other ON other.name = name_b
ANTI JOIN {{shared/labelled}} ON least(a, b) = name_a AND greatest(a, b) = name_b
