SELECT *, 'Budget' AS record_type FROM silver_budget
