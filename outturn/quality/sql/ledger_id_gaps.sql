WITH neighbours AS (
    SELECT project_id, id, lead(id) OVER (PARTITION BY project_id ORDER BY id) AS next_id
    FROM registered_expense_rows
)
SELECT project_id, id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - id - 1 AS missing_count
FROM neighbours
WHERE next_id - id > 1
