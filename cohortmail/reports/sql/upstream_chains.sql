-- A breadth-first search from each job, which carries along the jobs that it has seen.
-- uses: fresh_jobs
WITH RECURSIVE
waits AS (
    SELECT DISTINCT job AS waiter, upstream_job FROM run_attempts WHERE upstream_job IS NOT NULL
),
levels (job, hops, frontier, seen) AS (
    SELECT waiter, 1, list(upstream_job), list(upstream_job) FROM waits GROUP BY waiter
    UNION ALL
    SELECT job, hops + 1, list(DISTINCT upstream_job), seen || list(DISTINCT upstream_job)
    FROM (SELECT *, unnest(frontier) AS waiter FROM levels) JOIN waits USING (waiter)
    WHERE NOT list_contains(seen, upstream_job)
    GROUP BY job, hops, seen
)
SELECT
    job,
    count(*) FILTER (ancestor <> job) AS n_ancestors,
    coalesce(max(hops) FILTER (ancestor <> job), 0) AS depth,
    count(*) FILTER (ancestor <> job AND ancestor NOT IN (SELECT job FROM fresh_jobs)) AS n_stale,
    count(*) FILTER (ancestor = job) > 0 AS in_cycle
FROM (SELECT DISTINCT job FROM run_attempts)
LEFT JOIN (SELECT job, hops, unnest(frontier) AS ancestor FROM levels) USING (job)
GROUP BY job
