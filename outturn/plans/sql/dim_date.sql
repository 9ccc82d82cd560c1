SELECT DISTINCT
    strftime(date, '%Y%m%d')::INT AS date_id,
    date,
    year(date)::INT AS year,
    month(date)::INT AS month,
    day(date)::INT AS day,
    year(date)::INT AS year_id,
    strftime(date, '%Y%m')::INT AS month_id,
    monthname(date) AS month_name,
    dayname(date) AS day_name,
    quarter(date)::INT AS quarter,
    isodow(date) >= 6 AS is_weekend
FROM gold
WHERE date IS NOT NULL
