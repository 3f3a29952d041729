WITH starts AS (
    SELECT DISTINCT attempt_id, started_at, timezone('America/Santiago', started_at) AS wall
    FROM run_attempts
),
instants AS (
    SELECT
        *,
        if(hour(wall) < 12,
            timezone('America/Santiago', wall::DATE + TIME '12:00'),
            started_at + INTERVAL 30 MINUTES) AS send_at,
        timezone('America/Santiago', wall + INTERVAL 2 MONTHS) AS latest_end,
        -- DuckDB reads a repeated local time as its second occurrence.
        if(timezone('America/Santiago', latest_end - INTERVAL 1 HOUR) = wall + INTERVAL 2 MONTHS,
            latest_end - INTERVAL 1 HOUR, latest_end) AS end_at
    FROM starts
)
SELECT
    attempt_id,
    wall::DATE AS run_date,
    strftime(timezone('UTC', send_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS start_time,
    strftime(timezone('UTC', end_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS end_time,
    printf('UTC%+03d', (epoch_us(wall) - epoch_us(started_at)) // 3600000000) AS zone_label
FROM instants
