WITH cells AS (
    SELECT 'contacts' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM contacts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'users', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_lines', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_lines)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'subscriptions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM subscriptions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'hard_bounces', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hard_bounces)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name,
    count(is_cell) AS n_rows,
    count(is_cell) - count(cell) AS n_null,
    count(*) FILTER (cell = '') AS n_empty,
    count(DISTINCT cell) AS n_distinct
FROM information_schema.columns
LEFT JOIN (SELECT *, true AS is_cell FROM cells) USING (table_name, column_name)
WHERE table_name IN ('contacts', 'users', 'order_lines', 'subscriptions', 'hard_bounces')
GROUP BY table_name, column_name
