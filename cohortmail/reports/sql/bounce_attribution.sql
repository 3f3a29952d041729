-- uses: dated_catalog
SELECT
    b.address, timezone('UTC', b.bounced_at) AS bounced_at,
    e.project_id, e.send_token, segment, run_date
FROM (
    SELECT DISTINCT lower(trim(destination, ' ')) AS address, bounced_at
    FROM hard_bounces
    WHERE bounced_at IS NOT NULL
) b
LEFT JOIN endpoints e ON e.address = b.address AND e.imported_at <= b.bounced_at
LEFT JOIN dated_catalog c ON c.project_id = e.project_id AND c.send_token = e.send_token
QUALIFY row_number() OVER (
    PARTITION BY b.address, b.bounced_at
    ORDER BY e.imported_at DESC, e.project_id, e.send_token, segment
) = 1
