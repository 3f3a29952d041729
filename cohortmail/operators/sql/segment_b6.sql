-- uses: aged_lines
SELECT email, greeting
FROM aged_lines
WHERE age = 12 AND subscription_type <> 'UNIV'
GROUP BY email, name, greeting
