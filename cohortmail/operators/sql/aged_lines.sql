-- The eligible lines with their greeting and their age today.
-- uses: eligible_lines, name_greetings, settings
SELECT line.*, greeting, (SELECT today FROM settings) - activation_date AS age
FROM eligible_lines line
JOIN name_greetings ON line.name IS NOT DISTINCT FROM name_greetings.name
