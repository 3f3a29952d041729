-- uses: eligible_lines, due_lines
WITH starts AS (
    SELECT email, activation_date, list_sort(list_distinct(list(product_code))) AS product_codes
    FROM eligible_lines SEMI JOIN due_lines USING (email, activation_date)
    GROUP BY ALL
),
steps AS (
    SELECT *, unnest((SELECT list(DISTINCT age_days) FROM segment_catalog)) AS age_days FROM starts
)
SELECT email, activation_date, age_days, product_codes
FROM steps ANTI JOIN due_lines USING (email, activation_date, age_days)
