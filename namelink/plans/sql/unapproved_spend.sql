WITH probes AS MATERIALIZED {{shared/records}}
SELECT source, category, count(*) AS records, count(*) - count(name) AS unnamed_records,
    count(name) - count(approved_id) AS unapproved_records, coalesce(sum(amount), 0) AS spend_total,
    coalesce(sum(amount) FILTER (name IS NOT NULL AND approved_id IS NULL), 0) AS unapproved_total
FROM probes LEFT JOIN {{shared/best_approved}} USING (name)
GROUP BY source, category
