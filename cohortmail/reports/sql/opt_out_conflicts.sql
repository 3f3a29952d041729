-- uses: all_segments, settings
SELECT
    segment, address, count(DISTINCT send_token) AS n_tokens,
    timezone('UTC', max(imported_at)) AS last_imported_at
FROM (SELECT segment, trim(email, (SELECT blank FROM settings)) AS address FROM all_segments)
JOIN segment_catalog USING (segment)
JOIN endpoints USING (project_id, address)
WHERE opt_out = 'ALL'
GROUP BY segment, address
