SELECT
    address, project_id, send_token, opt_out, greeting,
    timezone('UTC', e.imported_at) AS imported_at
FROM endpoints e
WHERE opt_out = 'ALL' OR (
    address NOT IN (SELECT lower(trim(destination, ' ')) FROM hard_bounces)
    AND (
        e.imported_at >= TIMESTAMPTZ '2023-11-30 08:16:00+00'
        OR EXISTS (
            SELECT 1 FROM campaigns c
            WHERE c.project_id = e.project_id AND list_contains(c.tokens, e.send_token)
        )
    )
)
