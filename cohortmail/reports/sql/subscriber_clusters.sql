WITH RECURSIVE
holdings AS (
    SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY lower(trim(email, ' '))) AS hub
    FROM contacts
    WHERE user_id IS NOT NULL AND contains(email, '@')
),
links (a, b) AS (SELECT user_id, hub FROM holdings UNION SELECT hub, user_id FROM holdings),
reached (user_id, origin) AS (
    SELECT user_id, user_id FROM contacts WHERE user_id IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id AND b > origin
)
SELECT user_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY user_id
