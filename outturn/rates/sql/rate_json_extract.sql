WITH judged AS (
    SELECT
        *,
        CASE
            WHEN payload IS NULL THEN 'no-response'
            WHEN answer IS NULL THEN 'malformed-json'
            WHEN (answer ->> 'result') IS DISTINCT FROM 'success' THEN
                CASE
                    WHEN json_type(answer, 'error-type') = 'VARCHAR' THEN answer ->> 'error-type'
                    ELSE 'Unknown error'
                END
            WHEN json_type(answer, '$.conversion_rates.EUR') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN NULL
            ELSE 'missing-target'
        END AS error
    FROM parsed_responses
)
SELECT
    response_id, base_currency, fetched_at,
    CASE WHEN error IS NULL THEN TRY_CAST(answer ->> '$.conversion_rates.EUR' AS DOUBLE) END
        AS rate,
    error
FROM judged
