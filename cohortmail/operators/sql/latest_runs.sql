-- uses: settings
SELECT
    job, count(*) OVER (PARTITION BY job) AS n_rows,
    timezone('UTC', entry.last_run_at) AS last_run_at,
    timezone('UTC', entry.next_run_at) AS next_run_at,
    (epoch_us(greatest((SELECT as_of FROM settings), entry.next_run_at))
        - epoch_us(entry.next_run_at)) // 60000000 AS overdue_minutes
FROM run_registry entry
WHERE job IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY job ORDER BY entry.last_run_at DESC NULLS LAST, entry.next_run_at DESC NULLS LAST
) = 1
