SELECT
    project_id, id, year, month,
    year || '-' || repeat('0', 2 - length(month)) || month || '-01' AS period
FROM expense_rows
