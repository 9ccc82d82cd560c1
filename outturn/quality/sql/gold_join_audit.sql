SELECT
    project_id,
    coalesce(sum(partners) FILTER (side = 'budget'), 0)::BIGINT AS gold_rows,
    count(*) FILTER (side = 'budget' AND partners = 0) AS budget_rows_lost,
    count(*) FILTER (side = 'expenses' AND partners = 0) AS expense_rows_lost,
    coalesce(sum(eur) FILTER (side = 'budget' AND partners = 0), 0) AS budget_eur_lost,
    coalesce(sum(eur) FILTER (side = 'expenses' AND partners = 0), 0) AS actual_eur_lost,
    coalesce(sum(eur * (partners - 1)) FILTER (side = 'budget' AND partners > 0), 0)
        AS budget_eur_repeated,
    coalesce(sum(eur * (partners - 1)) FILTER (side = 'expenses' AND partners > 0), 0)
        AS actual_eur_repeated
FROM rows_with_partners
GROUP BY project_id
