-- Delivered budget rows with what cleaning finds out about them; unknown projects are dropped.
SELECT
    b.* RENAME (project_id AS delivered_id, budget_eur AS delivered_eur),
    r.project_id,
    r.country,
    CASE WHEN isfinite(b.budget_eur) THEN b.budget_eur END AS budget_eur,
    CASE
        WHEN regexp_full_match(b.year, '[1-9][0-9]{3}') AND regexp_full_match(b.month, '[0-9]{1,2}')
        THEN last_day(TRY_CAST(b.year || '-' || b.month || '-01' AS DATE))
    END AS date
FROM budget_rows AS b
LEFT JOIN project_aliases AS a ON a.alias_id = b.project_id
JOIN project_registry AS r ON r.project_id = coalesce(a.project_id, b.project_id)
