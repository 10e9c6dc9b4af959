WITH probes AS MATERIALIZED {{shared/ledger}}
SELECT set_id, i, supplier_name, approved_id, approved_name, score, runner_up_score,
    coalesce(candidates, 0) AS candidates
FROM probes LEFT JOIN {{shared/best_approved}} USING (name)
