WITH contradicted AS (
    SELECT *, isfinite(stated_eur) AND amount_eur IS NOT NULL AS is_compared
    FROM registered_expense_rows
    WHERE currency IS DISTINCT FROM original_currency
)
SELECT
    project_id, currency AS stated_currency, original_currency,
    count(*) AS row_count,
    count(*) FILTER (is_compared) AS compared_rows,
    sum(stated_eur) FILTER (is_compared) AS stated_eur,
    sum(amount_eur) FILTER (is_compared) AS recomputed_eur
FROM contradicted
GROUP BY ALL
