SELECT
    project_id, id, date, category, amount_local,
    median(amount_local) OVER peers AS median_local,
    count(*) OVER peers AS group_rows,
    amount_local / median_local AS ratio
FROM registered_expense_rows
WHERE amount_local > 0
WINDOW peers AS (PARTITION BY project_id, category)
QUALIFY group_rows >= 10 AND amount_local > 10 * median_local
