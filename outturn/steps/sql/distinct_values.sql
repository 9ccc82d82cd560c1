SELECT DISTINCT department, category FROM silver_budget
