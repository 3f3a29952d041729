-- uses: known_addresses
SELECT
    domain, count(*) AS n_addresses, count(*) FILTER (bounced) AS n_bounced,
    n_bounced / n_addresses AS bounce_rate
FROM known_addresses
GROUP BY domain
