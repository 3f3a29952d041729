-- Whether the daily job may start today, for real and as a trial.
-- uses: fresh_jobs
SELECT
    count(*) FILTER (job = 'source_load') > 0 AS may_try,
    may_try AND count(*) FILTER (job = 'daily_audiences') = 0 AS may_run
FROM fresh_jobs
