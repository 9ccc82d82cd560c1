SELECT
    project_id,
    department,
    category,
    abs(amount_local) AS reversed_local,
    count(DISTINCT coalesce(id::VARCHAR, 'none')) FILTER (amount_local < 0) AS reversal_count,
    count(DISTINCT coalesce(id::VARCHAR, 'none')) FILTER (amount_local > 0) AS posting_count,
    max(abs(amount_eur)) * (reversal_count - posting_count) AS unmatched_eur
FROM registered_expense_rows
GROUP BY project_id, department, category, reversed_local
HAVING reversal_count > posting_count
