WITH standing AS (
    SELECT
        t.project_id, t.date, t.department, t.category, t.received_at AS valid_from,
        v.version_number, v.budget_eur
    FROM budget_versions AS t
    JOIN budget_versions AS v
        ON v.project_id = t.project_id AND v.date = t.date
        AND v.department IS NOT DISTINCT FROM t.department
        AND v.category IS NOT DISTINCT FROM t.category
        AND v.received_at <= t.received_at
    QUALIFY row_number() OVER (
        PARTITION BY t.project_id, t.date, t.department, t.category, t.received_at
        ORDER BY v.version_number DESC, v.received_at DESC, v.budget_eur DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT *
    FROM standing
    WINDOW line AS (PARTITION BY project_id, date, department, category ORDER BY valid_from)
    QUALIFY version_number IS DISTINCT FROM lag(version_number) OVER line
        OR budget_eur IS DISTINCT FROM lag(budget_eur) OVER line
)
SELECT
    project_id, date, department, category, valid_from,
    lead(valid_from) OVER line AS valid_to,
    version_number,
    budget_eur,
    valid_to IS NULL AS is_current
FROM changes
WINDOW line AS (PARTITION BY project_id, date, department, category ORDER BY valid_from)
