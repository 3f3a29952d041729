-- What a run that passes the gates does for each segment.
-- uses: day_catalog, fallback_audience, day_endpoints
SELECT
    segment,
    if(count(email) > 0, 'scheduled', 'paused') AS status,
    count(email) AS n_recipients,
    coalesce(bool_or(is_fallback), false) AS used_fallback,
    send_token,
    (SELECT count(DISTINCT address) FROM day_endpoints e WHERE e.segment = c.segment) AS n_members
FROM day_catalog c LEFT JOIN fallback_audience USING (segment)
GROUP BY c.segment, send_token
