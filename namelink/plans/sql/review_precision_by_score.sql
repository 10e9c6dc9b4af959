WITH labelled AS MATERIALIZED {{shared/labelled}}, pairs AS (SELECT DISTINCT a, b FROM labelled),
bands AS (
    SELECT CAST(floor(score / 5) * 5 AS INTEGER) AS band, count(*) FILTER (is_approved) AS approved,
        count(*) FILTER (NOT is_approved) AS rejected
    FROM labelled JOIN {{shared/scores: 0}} USING (a, b)
    GROUP BY band
)
SELECT *, sum(approved) OVER upwards / sum(approved + rejected) OVER upwards AS precision_from,
    sum(approved) OVER upwards / nullif(sum(approved) OVER (), 0) AS recall_from
FROM bands
WINDOW upwards AS (ORDER BY band DESC)
