-- uses: day_endpoints, daily_gates, fresh_jobs
SELECT
    segment, address, send_token, greeting,
    may_run OR 'daily_audiences' IN (SELECT job FROM fresh_jobs) AS run_recorded
FROM day_endpoints JOIN daily_gates ON may_run OR NOT is_new
QUALIFY row_number() OVER (
    PARTITION BY segment, address ORDER BY imported_at DESC, greeting DESC NULLS LAST
) = 1
