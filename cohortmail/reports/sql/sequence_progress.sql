-- uses: eligible_lines, due_lines, settings
WITH latest AS (
    SELECT email, today, max(activation_date) AS activation_date
    FROM eligible_lines JOIN settings ON activation_date <= today
    GROUP BY email, today
),
sends AS (
    SELECT *, min(run_date) FILTER (run_date > today) OVER (PARTITION BY email) AS next_date
    FROM latest
    LEFT JOIN (SELECT DISTINCT email, activation_date, segment, run_date FROM due_lines)
        USING (email, activation_date)
)
SELECT
    email, activation_date,
    count(*) FILTER (run_date <= today) AS n_done,
    count(*) FILTER (run_date > today) AS n_left,
    max(run_date) FILTER (run_date <= today) AS last_date,
    next_date,
    coalesce(list(segment ORDER BY segment) FILTER (run_date = next_date), []) AS next_segments
FROM sends
GROUP BY email, activation_date, next_date
