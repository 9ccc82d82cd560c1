WITH days AS (
    SELECT
        currency,
        unnest(generate_series(
            min(quoted_on),
            (SELECT timezone('UTC', max(fetched_at))::DATE FROM rate_responses),
            INTERVAL 1 DAY
        ))::DATE AS rate_date
    FROM closing_quotes
    GROUP BY currency
)
SELECT
    d.currency, rate_date, rate,
    (rate_date - quoted_on)::INT AS age_days,
    rate / lag(rate) OVER (PARTITION BY d.currency ORDER BY rate_date) AS day_ratio
FROM days AS d
ASOF JOIN closing_quotes AS q ON d.currency = q.currency AND d.rate_date >= q.quoted_on
