SELECT * FROM silver_expenses WHERE date >= '2025-07-01' AND date <= '2025-12-31'
