SELECT
    strftime(date, '%Y%m%d')::INT AS date_key,
    strftime(date, '%Y%m')::INT AS year_month_key,
    date,
    record_type,
    coalesce(amount_eur_final, 0) AS amount_eur_final,
    project_id, country, department, category
FROM union_tagged
