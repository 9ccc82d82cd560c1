WITH sources AS (
    SELECT 'budget' AS side, count(*) AS source_rows FROM budget_rows
    UNION ALL
    SELECT 'expenses', count(*) FROM expense_rows
)
SELECT
    side,
    source_rows,
    source_rows - count(project_id) AS unregistered_rows,
    count(project_id) AS silver_rows,
    count(project_id) FILTER (project_id <> delivered_id) AS aliased_rows,
    count(project_id) FILTER (date IS NULL) AS undated_rows,
    count(project_id) FILTER (eur IS NULL) AS missing_eur_rows,
    count(project_id) FILTER (partners > 0) AS matched_rows
FROM sources
LEFT JOIN rows_with_partners USING (side)
GROUP BY side, source_rows
