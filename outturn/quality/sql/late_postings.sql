WITH delayed AS (
    SELECT *, timezone('UTC', received_at)::DATE - date AS delay FROM registered_expense_rows
)
SELECT
    project_id,
    date,
    count(*) FILTER (delay <= 30) AS on_time_rows,
    count(*) FILTER (delay > 30) AS late_rows,
    coalesce(sum(amount_eur) FILTER (delay <= 30), 0) AS on_time_eur,
    coalesce(sum(amount_eur) FILTER (delay > 30), 0) AS late_eur,
    max(delay)::INT AS max_delay_days
FROM delayed
GROUP BY ALL
HAVING max(delay) > 30
