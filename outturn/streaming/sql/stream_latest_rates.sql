WITH ordered AS (
    SELECT
        *,
        count(*) FILTER (rate > 0) OVER (
            PARTITION BY base_currency ORDER BY fetched_at DESC, response_id DESC
        ) AS usable_since
    FROM rate_json_extract
)
SELECT
    base_currency AS currency,
    max(rate) FILTER (rate > 0 AND usable_since = 1) AS rate,
    max(fetched_at) FILTER (rate > 0 AND usable_since = 1) AS rate_fetched_at,
    count(*) AS response_count,
    count(*) FILTER (usable_since = 0) AS failures_since
FROM ordered
GROUP BY base_currency
