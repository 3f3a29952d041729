-- uses: aged_lines
SELECT email, greeting
FROM aged_lines
WHERE age = 2 AND subscription_type <> 'UNIV' AND product_code = 'DIGITAL_SIN_CLUB'
GROUP BY email, name, greeting
