SELECT
    project_id, id, date,
    strftime(date, '%Y%m%d')::INT AS date_id, strftime(date, '%Y%m')::INT AS month_id
FROM month_end
