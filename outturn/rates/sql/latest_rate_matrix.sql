SELECT
    base_currency,
    entry.key AS target_currency,
    TRY_CAST(entry.value AS DOUBLE) AS rate,
    fetched_at,
    count(*) OVER pair AS quote_count
FROM parsed_responses, json_each(answer, '$.conversion_rates') AS entry
WHERE (answer ->> 'result') = 'success'
    AND json_type(answer, '$.conversion_rates') = 'OBJECT'
    AND entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND TRY_CAST(entry.value AS DOUBLE) > 0
WINDOW pair AS (PARTITION BY base_currency, entry.key)
QUALIFY row_number() OVER (pair ORDER BY fetched_at DESC, response_id DESC) = 1
