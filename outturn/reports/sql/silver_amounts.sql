-- The rows of both silver tables, each with its own side's amount.
SELECT
    * EXCLUDE (amount_eur_final),
    year(date)::INT AS year,
    CASE WHEN record_type = 'Budget' THEN amount_eur_final END AS planned,
    CASE WHEN record_type = 'Expense' THEN amount_eur_final END AS spent
FROM union_tagged
