WITH at_month_end AS (
    SELECT *
    FROM budget_versions
    WHERE timezone('UTC', received_at)::DATE <= date
    QUALIFY row_number() OVER (
        PARTITION BY project_id, date, department, category
        ORDER BY version_number DESC, received_at DESC, budget_eur DESC NULLS LAST
    ) = 1
)
SELECT
    n.project_id,
    n.date,
    count(*) FILTER (n.budget_eur IS DISTINCT FROM o.budget_eur) AS revised_lines,
    coalesce(sum(o.budget_eur), 0) AS month_end_budget_eur,
    coalesce(sum(n.budget_eur), 0) AS current_budget_eur,
    current_budget_eur - month_end_budget_eur AS revision_eur
FROM budget_upsert AS n
LEFT JOIN at_month_end AS o
    ON o.project_id = n.project_id
    AND o.date = n.date
    AND o.department IS NOT DISTINCT FROM n.department
    AND o.category IS NOT DISTINCT FROM n.category
GROUP BY n.project_id, n.date
HAVING revised_lines > 0
