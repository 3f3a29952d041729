-- Each cleaned address of any contact, its domain, and whether it bounced in any spelling.
SELECT
    address,
    string_split(address, '@')[-1] AS domain,
    address IN (SELECT lower(trim(destination, ' ')) FROM hard_bounces) AS bounced
FROM (SELECT DISTINCT lower(trim(email, ' ')) AS address FROM contacts WHERE contains(email, '@'))
