-- uses: completed_runs
SELECT
    job, day + 1 AS first_missed, lead(day) OVER (PARTITION BY job ORDER BY day) - 1 AS last_missed,
    (last_missed - day)::INTEGER AS n_days
FROM completed_runs
QUALIFY n_days > 0
