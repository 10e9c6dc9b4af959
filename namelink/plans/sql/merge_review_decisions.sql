WITH usable AS (
    SELECT DISTINCT least(source_id, matched_id) AS low, greatest(source_id, matched_id) AS high,
        lower(trim(validation_status, ' ')) AS status, reviewer, decision_id
    FROM review_decisions
    WHERE status IN ('approved', 'rejected', 'pending') AND source_id <> matched_id
)
SELECT low AS source_id, high AS matched_id, status AS validation_status, reviewer, decision_id,
    count(*) OVER pair AS decisions
FROM usable
WINDOW pair AS (PARTITION BY low, high)
QUALIFY decision_id = max(decision_id) OVER pair
