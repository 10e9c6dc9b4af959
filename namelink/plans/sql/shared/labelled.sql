SELECT one.name AS a, other.name AS b, validation_status = 'approved' AS is_approved
FROM {{merge_review_decisions}}
JOIN {{shared/records}} one ON one.i = source_id
JOIN {{shared/records}} other ON other.i = matched_id
WHERE validation_status <> 'pending' AND one.name IS NOT NULL AND other.name IS NOT NULL
