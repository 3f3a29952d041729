-- Each attempt that finished and was no trial, once, with the local date of its start.
SELECT DISTINCT
    attempt_id, job, upstream_job, started_at, finished_at,
    timezone('America/Santiago', started_at)::DATE AS day
FROM run_attempts
WHERE finished_at IS NOT NULL AND NOT test_mode
