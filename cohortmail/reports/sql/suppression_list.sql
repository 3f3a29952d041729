SELECT
    address, count(*) AS n_reports, count(DISTINCT destination) AS n_spellings,
    timezone('UTC', min(bounced_at)) AS first_bounced_at,
    timezone('UTC', max(bounced_at)) AS last_bounced_at,
    bool_or(destination = address) AS is_effective
FROM (SELECT *, lower(trim(destination, ' ')) AS address FROM hard_bounces)
GROUP BY address
