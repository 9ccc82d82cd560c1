SELECT date, project_id, country, department, category, budget_eur FROM silver_budget
