WITH finished AS (
    SELECT DISTINCT
        attempt_id, job, finished_at,
        timezone('America/Santiago', finished_at) AS wall,
        make_timestamp(epoch_us(finished_at) - epoch_us(started_at)) AS duration
    FROM run_attempts
    WHERE finished_at IS NOT NULL
)
SELECT
    attempt_id, job,
    strftime(wall, '%Y-%m-%dT%H:%M:%S')
        || printf('%+03d:00', (epoch_us(wall) - epoch_us(finished_at)) // 3600000000)
        AS finished_text,
    if(duration::TIME < TIME '00:00:01',
        strftime(duration, '%H:%M:%S.%g'), strftime(duration, '%H:%M:%S')) AS elapsed,
    timezone('UTC', timezone('America/Santiago', wall::DATE + 1 + TIME '05:16')) AS next_run_at
FROM finished
