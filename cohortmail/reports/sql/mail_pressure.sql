-- uses: past_sends
SELECT
    email, count(*) AS n_sends, count(DISTINCT run_date) AS n_days, max(in_week) AS peak_sends,
    first(run_date ORDER BY in_week DESC, run_date) AS peak_end
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY email ORDER BY run_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
    ) AS in_week
    FROM past_sends
)
GROUP BY email
