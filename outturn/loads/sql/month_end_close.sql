WITH closes AS (
    SELECT last_day(month) AS closed_month
    FROM (
        SELECT
            min(timezone('UTC', received_at))::DATE AS first_day,
            max(timezone('UTC', received_at))::DATE AS final_day
        FROM expense_rows
    ), range(date_trunc('month', first_day - 31), final_day, INTERVAL 1 MONTH) AS months(month)
    WHERE last_day(month) + 30 <= final_day
), states AS (
    SELECT closed_month, project_id, id, date, amount_local, amount_eur
    FROM registered_expense_rows
    JOIN closes ON timezone('UTC', received_at)::DATE <= closed_month + 30
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY closed_month, project_id, id
        ORDER BY received_at DESC, amount_local DESC NULLS LAST, date DESC NULLS LAST
    ) = 1
), counted AS (
    SELECT * FROM states WHERE date <= closed_month AND amount_eur IS NOT NULL
), counted_before AS (
    SELECT * REPLACE (last_day(closed_month + 1) AS closed_month) FROM counted
)
SELECT
    project_id, date, closed_month,
    date < closed_month AS is_adjustment,
    count(*) FILTER (now.amount_local IS DISTINCT FROM was.amount_local) AS changed_entries,
    coalesce(sum(now.amount_eur), 0) - coalesce(sum(was.amount_eur), 0) AS posted_eur,
    coalesce(sum(now.amount_eur), 0) AS reported_eur
FROM counted AS now
FULL JOIN counted_before AS was USING (closed_month, project_id, id, date)
WHERE closed_month IN (SELECT closed_month FROM closes)
GROUP BY project_id, date, closed_month
HAVING changed_entries > 0
