-- uses: settings
WITH cleaned AS (
    SELECT
        user_id,
        coalesce(lower(trim(email, (SELECT blank FROM settings))), '') AS address,
        coalesce(trim(name, (SELECT blank FROM settings)), '') AS greeting,
        (SELECT md5(today || '|todos') FROM settings) AS send_token
    FROM contacts LEFT JOIN users USING (user_id)
    WHERE contact_type = '03'
)
SELECT
    user_id, 'EMAIL' AS channel_type, address, 'NONE' AS opt_out, md5(address) AS email_md5,
    greeting, send_token,
    format('"EMAIL","{}","NONE","{}","{}","{}"',
        replace(address, '"', '""'), md5(address), replace(greeting, '"', '""'), send_token
    ) AS csv_text
FROM cleaned
