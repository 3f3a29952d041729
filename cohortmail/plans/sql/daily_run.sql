-- uses: day_outcomes, daily_gates
SELECT
    segment, coalesce(ran.status, 'blocked') AS status,
    n_recipients, used_fallback, send_token, n_members,
    if(ran.status = 'scheduled', '2024-01-31T15:00:00.000Z', NULL) AS start_time
FROM segment_catalog
LEFT JOIN (SELECT * FROM day_outcomes WHERE (SELECT may_run FROM daily_gates)) ran USING (segment)
