SELECT *
FROM budget_versions
QUALIFY row_number() OVER (
    PARTITION BY project_id, date, department, category
    ORDER BY version_number DESC, received_at DESC, budget_eur DESC NULLS LAST
) = 1
