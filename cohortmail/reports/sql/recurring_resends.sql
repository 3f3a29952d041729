-- uses: segment_members, settings
WITH running AS (
    SELECT
        campaign_id,
        timezone('America/Santiago', TRY_CAST(schedule.start_time AS TIMESTAMPTZ)) AS first_send,
        TRY_CAST(schedule.end_time AS TIMESTAMPTZ) AS end_at,
        unnest(range(1, date_diff('month', first_send, timezone('UTC', end_at)) + 1)) AS months
    FROM campaigns
    WHERE NOT is_paused AND schedule.frequency = 'MONTHLY'
)
SELECT campaign_id, timezone('UTC', instant) AS resend_at, count(address) AS n_addresses
FROM (
    SELECT *, timezone('America/Santiago', first_send + to_months(months)) AS instant FROM running
)
LEFT JOIN segment_members USING (campaign_id)
WHERE instant > (SELECT as_of FROM settings) AND instant <= end_at
GROUP BY campaign_id, instant
