-- uses: campaign_plan, day_catalog
WITH deciding AS (
    SELECT campaign_plan.*, [send_token] AS tokens
    FROM campaign_plan JOIN day_catalog USING (segment, project_id, campaign_id)
    QUALIFY segment = max(segment) OVER (PARTITION BY project_id, campaign_id)
)
SELECT
    campaign_id, project_id, name, template, is_paused,
    start_time, end_time, frequency, zone_label, segment_id, tokens
FROM deciding SEMI JOIN campaigns USING (project_id, campaign_id)
WHERE NOT is_paused
UNION ALL
SELECT
    campaign_id, project_id, c.name, c.template, coalesce(deciding.is_paused, c.is_paused),
    schedule.start_time, schedule.end_time, schedule.frequency, schedule.zone_label,
    c.segment_id, c.tokens
FROM campaigns c LEFT JOIN deciding USING (project_id, campaign_id)
WHERE deciding.is_paused IS NOT false
