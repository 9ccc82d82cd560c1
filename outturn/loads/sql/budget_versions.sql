SELECT
    project_id, date, department, category,
    CASE WHEN regexp_full_match(version, '[vV][0-9]{1,9}') THEN version[2:]::INT ELSE 0 END
        AS version_number,
    budget_eur,
    received_at
FROM registered_budget_rows
WHERE date IS NOT NULL
