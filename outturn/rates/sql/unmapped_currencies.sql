SELECT
    original_currency,
    rate_status AS reason,
    count(DISTINCT project_id) AS project_count,
    count(*) AS row_count,
    coalesce(sum(amount_local), 0) AS total_local
FROM registered_expense_rows
WHERE rate IS NULL
GROUP BY ALL
