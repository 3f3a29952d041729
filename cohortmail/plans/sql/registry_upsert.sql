-- uses: run_log_entries
WITH runs AS (
    SELECT
        job, language, timezone('UTC', finished_at) AS last_run_at, elapsed, frequency,
        next_run_at, comment
    FROM run_attempts JOIN run_log_entries USING (attempt_id, job)
    WHERE NOT test_mode
    QUALIFY row_number() OVER (PARTITION BY job ORDER BY finished_at DESC, attempt_id DESC) = 1
)
SELECT * FROM runs ANTI JOIN run_registry USING (job)
UNION ALL
SELECT runs.* REPLACE (known.language AS language, known.frequency AS frequency)
FROM runs JOIN run_registry known USING (job)
UNION ALL
SELECT
    job, language, timezone('UTC', last_run_at), elapsed, frequency,
    timezone('UTC', next_run_at), comment
FROM run_registry ANTI JOIN runs USING (job)
