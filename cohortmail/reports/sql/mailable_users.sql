-- uses: people, primary_contacts
WITH summary AS (
    SELECT
        people.user_id,
        count(contact.user_id) AS n_contacts,
        count(DISTINCT email) AS n_addresses,
        min(email) FILTER (email NOT IN (SELECT destination FROM hard_bounces)) AS email
    FROM people LEFT JOIN primary_contacts contact ON people.user_id = contact.user_id
    GROUP BY people.user_id
)
SELECT user_id, CASE
    WHEN n_contacts = 0 THEN 'no_contact'
    WHEN n_addresses = 0 THEN 'no_address'
    WHEN email IS NULL THEN 'bounced'
    ELSE 'mailable'
END AS state, n_addresses, email
FROM summary
