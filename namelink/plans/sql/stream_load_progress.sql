WITH dated AS (
    SELECT i, name, CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS load_date,
        min(load_date) OVER (PARTITION BY name) AS first_date
    FROM {{shared/records}}
    WHERE loaded_at IS NOT NULL
)
SELECT load_date, count(*) AS records, count(*) - count(name) AS unnamed_records,
    count(DISTINCT name) FILTER (load_date = first_date) AS new_names, max(i) AS highest_id
FROM dated
GROUP BY load_date
