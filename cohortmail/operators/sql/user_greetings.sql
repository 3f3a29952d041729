-- uses: name_greetings, settings
SELECT
    user_id, users.name, title_name, greeting,
    coalesce(trim(greeting, (SELECT blank FROM settings)), '') AS endpoint_greeting
FROM users JOIN name_greetings ON users.name IS NOT DISTINCT FROM name_greetings.name
