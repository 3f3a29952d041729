-- uses: fresh_jobs
SELECT *, CASE
    WHEN NOT upstream_fresh THEN 'upstream_stale'
    WHEN ran_today AND NOT test_mode THEN 'already_ran'
    ELSE 'run'
END AS verdict
FROM (
    SELECT DISTINCT
        job, upstream_job, test_mode,
        upstream_job IN (SELECT job FROM fresh_jobs) AS upstream_fresh,
        job IN (SELECT job FROM fresh_jobs) AS ran_today
    FROM run_attempts
    WHERE upstream_job IS NOT NULL
)
