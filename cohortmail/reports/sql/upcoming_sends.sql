-- uses: every_audience, settings
SELECT
    *,
    sum(n_sends) OVER (PARTITION BY domain ORDER BY run_date)::BIGINT AS n_cumulative,
    n_sends / sum(n_sends) OVER (PARTITION BY run_date) AS day_share
FROM (
    SELECT
        run_date, string_split(email, '@')[-1] AS domain,
        count(DISTINCT (segment, email)) AS n_sends, count(DISTINCT email) AS n_addresses
    FROM every_audience JOIN settings ON run_date > today
    GROUP BY ALL
)
