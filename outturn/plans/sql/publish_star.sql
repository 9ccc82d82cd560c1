SELECT 'gold_df' AS table_name, count(*) AS row_count FROM gold
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_department', count(*) FROM dim_department
UNION ALL SELECT 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_project', count(*) FROM dim_project
UNION ALL SELECT 'fact_expenses', count(*) FROM fact_expenses
