-- Each eligible line with each segment whose rules it meets, leaving the required code aside.
-- uses: eligible_lines
SELECT
    line.*, segment, age_days, activation_date + age_days AS run_date,
    only_code IS NULL OR product_code = only_code AS has_required_code,
    product_code = unless_code AS has_excluding_code
FROM eligible_lines line
JOIN segment_catalog
    ON (only_type IS NULL OR subscription_type = only_type)
    AND (barred_types IS NULL OR NOT list_contains(barred_types, subscription_type))
    AND (barred_code IS NULL OR product_code <> barred_code)
