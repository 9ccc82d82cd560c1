WITH seen AS (
    SELECT
        unnest(['department', 'category', 'project']) AS dimension,
        unnest([department, category, project_id]) AS member_name,
        dense_rank() OVER (ORDER BY received_at_x, id_x NULLS LAST) AS arrival
    FROM traced_pairs
)
SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY min(arrival), member_name) AS member_key,
    member_name
FROM seen
GROUP BY dimension, member_name
