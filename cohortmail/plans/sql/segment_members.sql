SELECT campaign_id, address, segment_id, is_paused, count(*) AS n_endpoints
FROM campaigns c
JOIN endpoints e ON c.project_id = e.project_id AND list_contains(c.tokens, e.send_token)
GROUP BY ALL
