SELECT name, count(*) AS records, min(i) AS first_id, count(DISTINCT supplier_name) AS spellings,
    coalesce(sum(amount), 0) AS spend_total, count(*) - count(amount) AS without_amount
FROM {{shared/records}}
WHERE name <> ''
GROUP BY name
HAVING count(*) > 1
