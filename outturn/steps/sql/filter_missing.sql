SELECT * FROM silver_expenses WHERE amount_local IS NULL
