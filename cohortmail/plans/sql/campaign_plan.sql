-- uses: day_catalog
SELECT
    segment, project_id, campaign_id, n_recipients, false AS is_paused,
    '2024-01-31T15:00:00.000Z' AS start_time, '2024-03-31T08:16:00.000Z' AS end_time,
    'MONTHLY' AS frequency, 'UTC-03' AS zone_label, template, display_name AS name, segment_id
FROM day_catalog
WHERE n_recipients > 0
UNION ALL BY NAME
SELECT segment, project_id, campaign_id, n_recipients, true AS is_paused
FROM day_catalog
WHERE n_recipients = 0
