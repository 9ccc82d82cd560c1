WITH months AS (
    SELECT
        project_id, department, date,
        sum(spent) - sum(planned) AS excess,
        year(date) * 12 + month(date)
            - rank() OVER (PARTITION BY project_id, department ORDER BY date) AS run
    FROM silver_amounts
    WHERE date IS NOT NULL
    GROUP BY project_id, department, date
    HAVING sum(spent) - sum(planned) > 0.005
)
SELECT
    project_id, department, min(date) AS first_date, max(date) AS last_date,
    count(*)::INT AS month_count, sum(excess) AS overspend_eur
FROM months
GROUP BY project_id, department, run
HAVING count(*) >= 3
