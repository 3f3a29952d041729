-- uses: primary_contacts, people, brand_lines, settings
WITH primaries AS (SELECT * FROM primary_contacts WHERE email IS NOT NULL),
deliverable AS (SELECT * FROM primaries ANTI JOIN hard_bounces ON email = destination),
persons AS (SELECT * FROM deliverable SEMI JOIN people USING (user_id)),
branded AS (SELECT * FROM persons JOIN brand_lines USING (user_id)),
live AS (
    SELECT * FROM branded JOIN subscriptions USING (order_id)
    WHERE doc_state = 'CO' AND status = 'ACTIVO'
),
welcomed AS (SELECT * FROM live WHERE order_type IN ('NUEVO', 'RENOVACION')),
due AS (
    SELECT * FROM welcomed
    WHERE (SELECT today FROM settings) - activated_at::DATE
        IN (SELECT age_days FROM segment_catalog)
),
stages (stage_no, stage, n_users) AS (
    SELECT 1, 'contact', count(DISTINCT user_id) FROM contacts
    UNION ALL SELECT 2, 'address', count(DISTINCT user_id) FROM contacts WHERE contains(email, '@')
    UNION ALL SELECT 3, 'primary', count(DISTINCT user_id) FROM primaries
    UNION ALL SELECT 4, 'not_bounced', count(DISTINCT user_id) FROM deliverable
    UNION ALL SELECT 5, 'person', count(DISTINCT user_id) FROM persons
    UNION ALL SELECT 6, 'brand', count(DISTINCT user_id) FROM branded
    UNION ALL SELECT 7, 'live', count(DISTINCT user_id) FROM live
    UNION ALL SELECT 8, 'order_type', count(DISTINCT user_id) FROM welcomed
    UNION ALL SELECT 9, 'due', count(DISTINCT user_id) FROM due
)
SELECT *, coalesce(lag(n_users) OVER (ORDER BY stage_no) - n_users, 0) AS n_lost FROM stages
