-- Active, default e-mail contacts; the cleaned address is null unless the field holds one.
SELECT user_id, email AS raw_email, if(contains(email, '@'), lower(trim(email, ' ')), NULL) AS email
FROM contacts
WHERE is_active = 'Y' AND is_default = 'Y' AND contact_type = '03'
