WITH lines AS (
    SELECT project_id, date, count(*) AS line_count, sum(budget_eur) AS budget_eur
    FROM budget_upsert
    GROUP BY ALL
),
entries AS (
    SELECT project_id, date, count(*) AS row_count, sum(amount_eur) AS actual_eur
    FROM ledger_upsert
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT
    project_id, date, country,
    coalesce(line_count, 0) AS budget_lines,
    coalesce(row_count, 0) AS entry_count,
    budget_eur, actual_eur, actual_eur - budget_eur AS variance_eur
FROM lines
FULL JOIN entries USING (project_id, date)
JOIN project_registry USING (project_id)
