-- The user rows of the types that are mailed.
SELECT user_id, name FROM users WHERE person_type IN ('N', 'M')
