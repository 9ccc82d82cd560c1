SELECT DISTINCT last_day(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))) AS date
FROM date_bounds
