WITH user_keys AS (
    SELECT user_id AS id, count(*) AS n, count(DISTINCT users) AS n_different FROM users GROUP BY id
),
order_keys AS (
    SELECT order_id AS id, count(*) AS n, count(DISTINCT subscriptions) AS n_different
    FROM subscriptions
    GROUP BY id
),
children (link, child_key, n, n_different, is_row) AS (
    SELECT 'contact_user', user_id, n, n_different, true
    FROM contacts LEFT JOIN user_keys ON user_id = id
    UNION ALL
    SELECT 'line_user', recipient_id, n, n_different, true
    FROM order_lines LEFT JOIN user_keys ON recipient_id = id
    UNION ALL
    SELECT 'line_order', order_id, n, n_different, true
    FROM order_lines LEFT JOIN order_keys ON order_id = id
)
SELECT
    link,
    count(is_row) AS n_rows,
    count(is_row) FILTER (child_key IS NULL) AS n_null,
    count(is_row) FILTER (child_key IS NOT NULL AND n IS NULL) AS n_orphan,
    count(is_row) FILTER (n = 1) AS n_single,
    count(is_row) FILTER (n > 1 AND n_different = 1) AS n_repeated,
    count(is_row) FILTER (n_different > 1) AS n_conflicting
FROM (SELECT unnest(['contact_user', 'line_user', 'line_order']) AS link)
LEFT JOIN children USING (link)
GROUP BY link
