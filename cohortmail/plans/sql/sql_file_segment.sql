-- uses: settings
WITH renewed AS (
    SELECT DISTINCT email, name
    FROM subscriptions
    JOIN order_lines USING (order_id)
    JOIN users ON user_id = recipient_id
    JOIN contacts USING (user_id)
    JOIN settings ON activated_at::DATE = today - 7
    WHERE order_type = 'RENOVACION' AND contact_type = '03'
),
cleaned AS (
    SELECT
        coalesce(lower(trim(email, (SELECT blank FROM settings))), '') AS address,
        coalesce(trim(name, (SELECT blank FROM settings)), '') AS greeting
    FROM (
        SELECT * FROM renewed
        UNION ALL
        SELECT email, name FROM fallback_recipients WHERE NOT EXISTS (SELECT 1 FROM renewed)
    )
)
SELECT *, md5(address) AS email_md5, (SELECT md5(today || '|renovados') FROM settings) AS send_token
FROM cleaned
