-- uses: day_catalog
SELECT
    segment, project_id, segment_id, display_name || ' 2024-01-31 05:16:00' AS label,
    'incluirEnEnvio' AS attribute, 'INCLUSIVE' AS match_type, send_token
FROM day_catalog
WHERE n_recipients > 0
