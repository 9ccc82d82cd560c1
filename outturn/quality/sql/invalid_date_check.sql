WITH sides AS (
    SELECT 'budget' AS side, year, month, project_id FROM budget_rows
    UNION ALL
    SELECT 'expenses', year, month, project_id FROM expense_rows
),
dated AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(year, '[1-9][0-9]{3}') AND regexp_full_match(month, '[0-9]{1,2}')
            THEN last_day(TRY_CAST(year || '-' || month || '-01' AS DATE))
        END AS date
    FROM sides
)
SELECT
    side, year, month, date IS NOT NULL AS is_valid, date,
    count(*) AS row_count, count(DISTINCT project_id) AS project_count
FROM dated
GROUP BY ALL
