SELECT project_id, id, date, dayname(date) IN ('Saturday', 'Sunday') AS is_weekend FROM month_end
