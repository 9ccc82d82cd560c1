WITH marked AS (
    SELECT *, coalesce(date BETWEEN '2025-07-01' AND '2025-12-31', false) AS is_open
    FROM silver_expenses
)
SELECT
    project_id,
    count(*) FILTER (is_open) AS open_rows,
    count(amount_local) FILTER (is_open) AS open_filled_rows,
    count(*) FILTER (NOT is_open AND amount_local IS NULL) AS other_blank_rows,
    bool_and(is_open = (amount_local IS NULL)) AS as_expected,
    min(date) AS first_date,
    max(date) AS last_date,
    max(date) FILTER (amount_local IS NOT NULL) AS last_actual_date
FROM marked
GROUP BY project_id
