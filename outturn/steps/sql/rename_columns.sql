SELECT
    department AS department_name, category AS category_name, budget_eur AS amount_eur_final,
    project_id AS project_name, country, date
FROM silver_budget
