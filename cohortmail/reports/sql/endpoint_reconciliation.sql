-- uses: past_sends, dated_catalog, settings
WITH due AS (
    SELECT DISTINCT segment, trim(email, blank) AS address, true AS is_due
    FROM past_sends JOIN settings ON run_date = today - 1
),
in_store AS (
    SELECT segment, address, count(*) AS n
    FROM endpoints
    JOIN dated_catalog USING (project_id, send_token)
    JOIN settings ON run_date = today - 1
    GROUP BY ALL
)
SELECT
    segment, address,
    CASE WHEN n IS NULL THEN 'missing' WHEN is_due THEN 'matched' ELSE 'unexpected' END AS state,
    coalesce(n, 0) AS n_stored
FROM due FULL JOIN in_store USING (segment, address)
