-- For each name of the table probes, the first of its approved suppliers by score and then id.
WITH choices AS MATERIALIZED {{shared/approved}}
SELECT a AS name, approved_id, supplier_name AS approved_name, score, lead(score) OVER ranking AS runner_up_score,
    count(*) OVER (PARTITION BY a) AS candidates
FROM {{shared/links: 85}} JOIN choices ON choices.name = b
WINDOW ranking AS (PARTITION BY a ORDER BY score DESC, approved_id)
QUALIFY row_number() OVER ranking = 1
