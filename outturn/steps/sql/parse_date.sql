SELECT
    *,
    CASE
        WHEN regexp_full_match(period, '[1-9]\d{3}-\d\d-\d\d')
        THEN try_strptime(period, '%Y-%m-%d')::DATE
    END AS first_day
FROM period_string
