SELECT date_id, department_id, country_id, category_id, project_id_numeric, budget_eur, amount_eur
FROM attach_dimension_keys
