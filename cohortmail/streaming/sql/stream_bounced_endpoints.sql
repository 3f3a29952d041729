SELECT DISTINCT
    project_id, send_token, address,
    timezone('UTC', e.imported_at) AS imported_at, timezone('UTC', b.bounced_at) AS bounced_at
FROM endpoints e
JOIN hard_bounces b
    ON address = lower(trim(destination, ' '))
    AND b.bounced_at BETWEEN e.imported_at AND e.imported_at + INTERVAL 72 HOURS
