SELECT
    timezone('UTC', received_at)::DATE AS arrival_date,
    country,
    count(*) AS row_count,
    count(*) - count(date) AS undated_rows,
    count(*) - count(amount_local) AS no_amount_rows,
    count(*) FILTER (timezone('UTC', received_at)::DATE - date > 30) AS late_rows
FROM examined_expense_rows
GROUP BY ALL
