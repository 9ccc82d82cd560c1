-- The last usable response of each currency on each UTC day.
SELECT base_currency AS currency, timezone('UTC', fetched_at)::DATE AS quoted_on, fetched_at, rate
FROM rate_json_extract
WHERE rate > 0
QUALIFY row_number() OVER (
    PARTITION BY currency, quoted_on ORDER BY fetched_at DESC, response_id DESC
) = 1
