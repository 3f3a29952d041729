-- uses: aged_lines
SELECT email, greeting
FROM aged_lines
WHERE age = 3 AND subscription_type <> 'UNIV'
GROUP BY email, name, greeting
