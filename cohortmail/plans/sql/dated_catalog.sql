-- Each segment on each day of the history, with that day's send token.
-- uses: settings
SELECT *, md5(run_date || '|' || display_name) AS send_token
FROM (
    SELECT *, unnest(
        (SELECT generate_series(history_start, today, INTERVAL 1 DAY) FROM settings)
    )::DATE AS run_date
    FROM segment_catalog
)
