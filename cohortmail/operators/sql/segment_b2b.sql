-- uses: aged_lines
WITH second_day AS (SELECT * FROM aged_lines WHERE age = 2 AND subscription_type <> 'UNIV')
SELECT email, greeting
FROM second_day
WHERE product_code = 'DIGITAL_CON_CLUB'
    AND raw_email NOT IN (SELECT email FROM second_day WHERE product_code = 'DIGITAL_IMPRESO')
GROUP BY email, name, greeting
