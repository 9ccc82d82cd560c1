SELECT * REPLACE (coalesce(amount_eur, 0) AS amount_eur) FROM silver_expenses
