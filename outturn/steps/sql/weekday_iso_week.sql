SELECT
    project_id, id, date,
    (isodow(date) - 1)::INT AS day_of_week_num, weekofyear(date)::INT AS week_of_year
FROM month_end
