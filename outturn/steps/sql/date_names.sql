SELECT
    project_id, id, date,
    monthname(date) AS month_name,
    monthname(date)[:3] AS short_month_name,
    dayname(date) AS day_name
FROM month_end
