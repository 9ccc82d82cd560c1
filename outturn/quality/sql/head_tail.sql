WITH ordered AS (
    SELECT
        row_number() OVER (
            ORDER BY record_type DESC, date, project_id, department, category, amount_eur_final
        ) AS row_position,
        record_type, date, project_id, country, department, category, amount_eur_final
    FROM fact_analysis
)
SELECT 'head' AS edge, * FROM ordered WHERE row_position <= 5
UNION ALL
SELECT 'tail', * FROM ordered WHERE row_position > (SELECT count(*) - 5 FROM ordered)
