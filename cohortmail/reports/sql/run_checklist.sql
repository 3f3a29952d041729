-- The input tables have no staging folder, so nothing is left staged.
-- uses: dated_catalog, settings
WITH checks AS (
    SELECT
        segment,
        is_paused,
        (SELECT count(DISTINCT address) FROM endpoints e
            WHERE e.project_id = day.project_id AND e.send_token = day.send_token) AS n_members,
        tokens IS NOT DISTINCT FROM [send_token] AS has_token,
        coalesce(timezone('America/Santiago', TRY_CAST(schedule.start_time AS TIMESTAMPTZ))
            >= run_date, false) AS is_rescheduled,
        true AS is_cleared,
        (SELECT timezone('America/Santiago', max(last_run_at))::DATE
            FROM run_registry WHERE job = 'daily_audiences')
            IS NOT DISTINCT FROM run_date AS is_recorded
    FROM dated_catalog day LEFT JOIN campaigns USING (project_id, campaign_id)
    WHERE run_date = (SELECT today - 1 FROM settings)
)
SELECT
    *,
    is_recorded AND if(n_members > 0,
        has_token AND is_rescheduled AND NOT is_paused, is_paused IS true) AS passed
FROM checks
