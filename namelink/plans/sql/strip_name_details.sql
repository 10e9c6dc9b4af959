WITH details AS (SELECT coalesce(list({{shared/cleaned: term}}), []) AS terms FROM detail_terms),
shortened AS (
    SELECT name, records, {{shared/words: name}} AS words,
        list_filter(words, lambda token: NOT list_contains(terms, token)) AS remaining
    FROM {{shared/names}}, details
)
SELECT name, records, coalesce(array_to_string(IF(remaining = [], words, remaining), ' '), '') AS short_name,
    CAST(IF(remaining = [], 0, len(words) - len(remaining)) AS INTEGER) AS dropped
FROM shortened
