WITH seen AS (
    SELECT
        unnest(['department', 'country', 'category', 'project']) AS dimension,
        unnest([department, country, category, project_id]) AS member,
        CASE
            WHEN received_at < '2024-01-01 00:00:00+00' THEN 1
            WHEN received_at < '2025-01-01 00:00:00+00' THEN 2
            ELSE 3
        END AS load_number
    FROM registered_expense_rows
)
SELECT
    dimension,
    member,
    row_number() OVER (PARTITION BY dimension ORDER BY min(load_number), member) AS member_id,
    min(load_number) AS first_load
FROM seen
GROUP BY dimension, member
