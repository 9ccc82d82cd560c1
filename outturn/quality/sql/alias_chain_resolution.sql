WITH RECURSIVE walks (alias_id, reached, visited) AS (
    SELECT alias_id, project_id, [alias_id] FROM project_aliases
    UNION ALL
    SELECT w.alias_id, a.project_id, list_append(w.visited, w.reached)
    FROM walks AS w
    JOIN project_aliases AS a ON a.alias_id = w.reached
    WHERE NOT list_contains(w.visited, w.reached)
        AND w.reached NOT IN (SELECT project_id FROM project_registry)
),
ends AS (
    SELECT
        *,
        CASE
            WHEN reached IN (SELECT project_id FROM project_registry) THEN 'resolved'
            WHEN list_contains(visited, reached) THEN 'cycle'
            ELSE 'dead_end'
        END AS status
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY alias_id ORDER BY len(visited) DESC) = 1
)
SELECT
    alias_id,
    status,
    CASE WHEN status <> 'cycle' THEN reached END AS final_id,
    CASE WHEN status <> 'cycle' THEN len(visited)::INT END AS hops
FROM ends
