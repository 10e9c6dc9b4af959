SELECT name, count(*) AS records, min(i) AS first_id, coalesce(sum(amount), 0) AS spend
FROM {{shared/records}}
WHERE name IS NOT NULL
GROUP BY name
