WITH first_states AS (
    SELECT *
    FROM registered_expense_rows
    QUALIFY row_number() OVER (
        PARTITION BY project_id, id
        ORDER BY
            received_at, amount_local NULLS FIRST, date NULLS FIRST,
            department NULLS FIRST, category NULLS FIRST
    ) = 1
)
SELECT
    project_id,
    id,
    f.received_at AS first_received_at,
    l.received_at AS corrected_at,
    f.amount_local AS first_amount_local,
    l.amount_local,
    CASE
        WHEN l.amount_eur IS NOT NULL OR f.amount_eur IS NOT NULL
        THEN coalesce(l.amount_eur, 0) - coalesce(f.amount_eur, 0)
    END AS change_eur,
    (l.date, l.department, l.category) IS DISTINCT FROM (f.date, f.department, f.category)
        AS was_moved
FROM first_states AS f
JOIN ledger_upsert AS l USING (project_id, id)
WHERE was_moved OR l.amount_local IS DISTINCT FROM f.amount_local
