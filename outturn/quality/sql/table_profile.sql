WITH profiles AS (
    SELECT 'silver_budget' AS table_name, * FROM (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM silver_budget
    ) UNPIVOT (facts FOR column_name IN (*))
    UNION ALL
    SELECT 'silver_expenses', * FROM (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM silver_expenses
    ) UNPIVOT (facts FOR column_name IN (*))
    UNION ALL
    SELECT 'gold', * FROM (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM gold
    ) UNPIVOT (facts FOR column_name IN (*))
)
SELECT
    table_name,
    column_name,
    replace(lower(facts[1]), 'varchar', 'string') AS data_type,
    facts[2] AS row_count,
    facts[3] AS non_null_count,
    facts[2] - facts[3] AS null_count,
    facts[4] AS distinct_count
FROM profiles
