SELECT department, category, budget_eur, project_id, country, date FROM registered_budget_rows
