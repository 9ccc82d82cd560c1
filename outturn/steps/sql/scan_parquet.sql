SELECT * FROM silver_budget
