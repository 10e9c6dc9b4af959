SELECT a AS name_a, b AS name_b, score, one.records AS records_a, other.records AS records_b
FROM {{shared/name_links: 85}}
JOIN {{shared/names}} one ON one.name = a
JOIN {{shared/names}} other ON other.name = b
WHERE a < b
