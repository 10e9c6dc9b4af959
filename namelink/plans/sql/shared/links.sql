-- Each name a of the table probes and b of the table choices that reach the threshold $1. Edit distance
-- tells how many points a pair loses at least: on the sort score, and without a shared word on the set score too.
WITH forms AS MATERIALIZED (
    SELECT name, list_sort({{shared/words: name}}) AS words,
        -- levenshtein() counts bytes, so every character is made one byte.
        regexp_replace(array_to_string(words, ' '), '[^ -~]', '?', 'g') AS sorted,
        regexp_replace(array_to_string(list_sort(list_distinct(words)), ' '), '[^ -~]', '?', 'g') AS once
    FROM (SELECT name FROM probes UNION SELECT name FROM choices)
), plausible AS MATERIALIZED (
    SELECT p.name AS probe, c.name AS choice
    FROM (SELECT * FROM forms SEMI JOIN probes USING (name)) p, (SELECT * FROM forms SEMI JOIN choices USING (name)) c
    WHERE CASE
        WHEN list_has_any(p.words, c.words) THEN 40 * levenshtein(p.sorted, c.sorted) / strlen(p.sorted || c.sorted)
        WHEN p.once <> p.sorted OR c.once <> c.sorted THEN 40 * levenshtein(p.once, c.once) / strlen(p.once || c.once)
            + 40 * levenshtein(p.sorted, c.sorted) / strlen(p.sorted || c.sorted)
        WHEN 80 * abs(strlen(p.once) - strlen(c.once)) / (strlen(p.once) + strlen(c.once)) > 100.001 - $1 THEN 100
        ELSE 80 * levenshtein(p.once, c.once) / strlen(p.once || c.once)
    END <= 100.001 - $1
), pairs AS MATERIALIZED (
    SELECT DISTINCT least(probe, choice) AS a, greatest(probe, choice) AS b FROM plausible
)
SELECT probe AS a, choice AS b, score
FROM plausible
JOIN {{shared/scores: $1}} scored ON scored.a = least(probe, choice) AND scored.b = greatest(probe, choice)
WHERE score >= $1
