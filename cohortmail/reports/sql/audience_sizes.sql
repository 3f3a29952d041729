-- uses: dated_catalog, audience_backfill
SELECT
    run_date, segment, count(email) AS n_rows, count(DISTINCT email) AS n_addresses,
    if(count(email) > 0, count(email), (SELECT count(*) FROM fallback_recipients)) AS n_exported
FROM dated_catalog LEFT JOIN audience_backfill USING (run_date, segment)
GROUP BY run_date, segment
