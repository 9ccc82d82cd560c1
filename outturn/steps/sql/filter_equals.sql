SELECT * FROM expense_rows WHERE year = '2025' AND month = '07'
