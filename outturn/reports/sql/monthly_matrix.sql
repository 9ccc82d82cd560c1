SELECT
    project_id, department, year(date)::INT AS year, record_type,
    sum(amount_eur_final) FILTER (month(date) = 1) AS m01,
    sum(amount_eur_final) FILTER (month(date) = 2) AS m02,
    sum(amount_eur_final) FILTER (month(date) = 3) AS m03,
    sum(amount_eur_final) FILTER (month(date) = 4) AS m04,
    sum(amount_eur_final) FILTER (month(date) = 5) AS m05,
    sum(amount_eur_final) FILTER (month(date) = 6) AS m06,
    sum(amount_eur_final) FILTER (month(date) = 7) AS m07,
    sum(amount_eur_final) FILTER (month(date) = 8) AS m08,
    sum(amount_eur_final) FILTER (month(date) = 9) AS m09,
    sum(amount_eur_final) FILTER (month(date) = 10) AS m10,
    sum(amount_eur_final) FILTER (month(date) = 11) AS m11,
    sum(amount_eur_final) FILTER (month(date) = 12) AS m12,
    sum(amount_eur_final) AS total_eur
FROM fact_analysis
WHERE date IS NOT NULL
GROUP BY ALL
