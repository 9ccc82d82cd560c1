SELECT
    project_id, id, date, year(date)::INT AS year, quarter(date)::INT AS quarter,
    month(date)::INT AS month, day(date)::INT AS day
FROM month_end
