SELECT 'department' AS dimension, department AS member, department_id AS member_id
FROM dim_department
UNION ALL SELECT 'country', * FROM dim_country
UNION ALL SELECT 'category', * FROM dim_category
UNION ALL SELECT 'project', * FROM dim_project
