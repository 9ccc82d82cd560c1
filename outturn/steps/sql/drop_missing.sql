SELECT * FROM silver_expenses WHERE date IS NOT NULL AND amount_eur IS NOT NULL
