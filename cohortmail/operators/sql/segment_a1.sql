-- uses: aged_lines
SELECT email, greeting
FROM aged_lines
WHERE age = 1 AND subscription_type NOT IN ('FIDE', 'UNIV', 'CORTESIA')
GROUP BY email, name, greeting
