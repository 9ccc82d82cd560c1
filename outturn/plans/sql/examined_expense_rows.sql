-- Every delivered ledger row with what cleaning finds out about it, registered or not.
WITH parsed AS (
    SELECT
        e.* RENAME (
            project_id AS delivered_id, amount_local AS amount_text, amount_eur AS stated_eur
        ),
        r.project_id,
        r.country,
        r.currency AS original_currency,
        CASE
            WHEN regexp_full_match(e.year, '[1-9][0-9]{3}')
                AND regexp_full_match(e.month, '[0-9]{1,2}')
            THEN last_day(TRY_CAST(e.year || '-' || e.month || '-01' AS DATE))
        END AS date,
        CASE
            WHEN regexp_full_match(e.amount_local, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(e.amount_local AS DOUBLE))
            THEN TRY_CAST(e.amount_local AS DOUBLE)
        END AS amount_local,
        CASE WHEN r.currency = 'EUR' THEN 1 WHEN isfinite(p.rate) THEN p.rate END AS rate,
        CASE
            WHEN r.currency = 'EUR' THEN 'identity'
            WHEN p.currency IS NULL THEN 'unknown_currency'
            WHEN isfinite(p.rate) THEN 'converted'
            ELSE 'missing_rate'
        END AS rate_status
    FROM expense_rows AS e
    LEFT JOIN project_aliases AS a ON a.alias_id = e.project_id
    LEFT JOIN project_registry AS r ON r.project_id = coalesce(a.project_id, e.project_id)
    LEFT JOIN pinned_rates AS p ON p.currency = r.currency
)
SELECT *, amount_local * rate AS amount_eur FROM parsed
