SELECT
    m.project_id, m.department, m.date, m.actual_eur,
    max(e.actual_eur) FILTER (e.month_number = m.month_number - 1) AS prior_month_eur,
    max(e.actual_eur) FILTER (e.month_number = m.month_number - 12) AS prior_year_eur,
    CASE WHEN prior_year_eur >= 0.005 THEN m.actual_eur / prior_year_eur - 1 END AS year_growth,
    sum(e.actual_eur) FILTER (e.month_number > m.month_number - 12) AS trailing_12m_eur,
    (count(*) FILTER (e.month_number > m.month_number - 12))::INT AS trailing_months
FROM monthly_spending AS m
JOIN monthly_spending AS e
    ON e.project_id = m.project_id
    AND e.department IS NOT DISTINCT FROM m.department
    AND e.date <= m.date
GROUP BY m.project_id, m.department, m.date, m.actual_eur
