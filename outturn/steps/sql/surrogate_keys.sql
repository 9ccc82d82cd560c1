WITH seen AS (
    SELECT
        unnest(['department', 'country', 'category', 'project']) AS dimension,
        unnest([department, country, category, project_id]) AS member_name,
        dense_rank() OVER (ORDER BY received_at, id NULLS LAST) AS arrival
    FROM registered_budget_rows
)
SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY min(arrival), member_name) AS member_key,
    member_name
FROM seen
GROUP BY dimension, member_name
