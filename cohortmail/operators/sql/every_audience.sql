-- The audiences of all days, past and future.
-- uses: due_lines, name_greetings
SELECT run_date, segment, email, greeting
FROM (SELECT DISTINCT run_date, segment, email, name FROM due_lines) due
JOIN name_greetings ON due.name IS NOT DISTINCT FROM name_greetings.name
