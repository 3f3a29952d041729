-- uses: every_audience, settings
WITH attempts AS (
    SELECT
        timezone('America/Santiago', started_at)::DATE AS day,
        finished_at IS NOT NULL AND NOT test_mode AS completed
    FROM run_attempts
    WHERE job = 'daily_audiences'
)
SELECT run_date AS missed_date, segment, email, greeting, (today - run_date)::INTEGER AS days_late
FROM every_audience JOIN settings ON run_date < today
WHERE run_date >= (SELECT min(day) FROM attempts)
    AND run_date NOT IN (SELECT day FROM attempts WHERE completed)
