SELECT base_currency AS currency, 'EUR' AS target_currency, rate, error
FROM rate_json_extract
WHERE base_currency <> 'EUR'
QUALIFY row_number() OVER (
    PARTITION BY base_currency ORDER BY fetched_at DESC, response_id DESC
) = 1
UNION ALL
SELECT 'EUR', 'EUR', 1, NULL
