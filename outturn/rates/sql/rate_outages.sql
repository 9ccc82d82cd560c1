WITH stale AS (
    SELECT
        currency,
        min(rate_date) AS first_day,
        max(rate_date) AS last_day,
        count(*)::INT AS day_count,
        min(rate) AS rate_before
    FROM daily_rate_series
    WHERE age_days > 0
    GROUP BY currency, rate_date - age_days
)
SELECT s.*, d.rate AS rate_after
FROM stale AS s
LEFT JOIN daily_rate_series AS d ON d.currency = s.currency AND d.rate_date = s.last_day + 1
WHERE day_count >= 7
