-- uses: completed_runs
WITH looked_back AS (
    SELECT
        *,
        (SELECT max(finished_at) FROM completed_runs other
            WHERE other.job = run.upstream_job AND other.finished_at <= run.started_at) AS upstream,
        (SELECT max(finished_at) FROM completed_runs other
            WHERE other.job = run.job AND other.finished_at <= run.started_at
                AND other.attempt_id <> run.attempt_id) AS previous
    FROM completed_runs run
)
SELECT
    attempt_id, job,
    timezone('UTC', upstream) AS upstream_at,
    timezone('UTC', previous) AS previous_at,
    upstream_job IS NOT NULL
        AND timezone('America/Santiago', upstream)::DATE IS DISTINCT FROM day AS stale_upstream,
    timezone('America/Santiago', previous)::DATE IS NOT DISTINCT FROM day AS ran_twice
FROM looked_back
WHERE stale_upstream OR ran_twice
