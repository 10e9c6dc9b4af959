WITH probes AS MATERIALIZED {{shared/records}}
SELECT i, name, approved_id, score FROM probes LEFT JOIN {{shared/best_approved}} USING (name)
