-- uses: aged_lines
SELECT email, greeting
FROM aged_lines
WHERE age = 1 AND subscription_type = 'FIDELIZACION'
GROUP BY email, name, greeting
