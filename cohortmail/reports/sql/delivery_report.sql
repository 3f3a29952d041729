-- uses: dated_catalog, bounce_attribution
WITH mailings AS (
    SELECT
        segment, run_date,
        count(DISTINCT address) AS n_addresses,
        count(DISTINCT address) FILTER (opt_out = 'ALL') AS n_opted_out,
        count(DISTINCT address) FILTER (bounced) AS n_bounced
    FROM endpoints
    JOIN dated_catalog USING (project_id, send_token)
    LEFT JOIN (
        SELECT DISTINCT project_id, send_token, address, true AS bounced FROM bounce_attribution
    ) USING (project_id, send_token, address)
    GROUP BY segment, run_date
)
SELECT
    *,
    n_opted_out / n_addresses AS opt_out_rate,
    n_bounced / n_addresses AS bounce_rate,
    (SELECT sum(n_bounced) / sum(n_addresses) FROM mailings lately
        WHERE lately.segment = m.segment
            AND lately.run_date BETWEEN m.run_date - 6 AND m.run_date) AS bounce_rate_7d
FROM mailings m
