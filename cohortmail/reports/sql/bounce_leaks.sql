-- uses: past_sends, settings
SELECT
    address, min(destination) AS destination, count(DISTINCT (run_date, segment)) AS n_sends,
    min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM (SELECT *, lower(trim(email, (SELECT blank FROM settings))) AS address FROM past_sends)
JOIN (
    SELECT DISTINCT destination, lower(trim(destination, (SELECT blank FROM settings))) AS address
    FROM hard_bounces
) USING (address)
GROUP BY address
