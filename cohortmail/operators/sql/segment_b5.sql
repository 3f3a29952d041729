-- uses: aged_lines
SELECT email, greeting
FROM aged_lines
WHERE age = 5 AND subscription_type <> 'UNIV' AND product_code <> 'PLAN_DIGITAL_SIN_CLUB'
GROUP BY email, name, greeting
