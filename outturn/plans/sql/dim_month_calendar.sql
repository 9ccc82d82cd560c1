SELECT
    strftime(date, '%Y%m%d')::INT AS date_key,
    date,
    year(date)::INT AS year,
    month(date)::INT AS month_num,
    strftime(date, '%b') AS month_name,
    monthname(date) AS month_name_full,
    quarter(date)::INT AS quarter,
    (isodow(date) - 1)::INT AS day_of_week_num,
    dayname(date) AS day_of_week_name,
    day(date)::INT AS day_of_month,
    weekofyear(date)::INT AS week_of_year,
    strftime(date, '%Y%m')::INT AS year_month_key
FROM month_spine
