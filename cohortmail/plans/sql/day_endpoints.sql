-- The endpoints under each segment's token for today: stored before, or added by today's export.
-- uses: staged_export, day_catalog, settings
SELECT segment, address, send_token, greeting, imported_at, is_new
FROM (
    SELECT project_id, send_token, address, greeting, imported_at, false AS is_new FROM endpoints
    UNION ALL
    SELECT project_id, send_token, address, greeting, (SELECT as_of FROM settings), true
    FROM staged_export JOIN segment_catalog USING (segment)
    WHERE contains(address, '@')
)
JOIN day_catalog USING (project_id, send_token)
