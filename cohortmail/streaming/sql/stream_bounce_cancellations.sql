-- uses: primary_contacts, people, brand_lines, welcomed_orders, settings
WITH pending AS (
    SELECT *, activation_date + age_days AS run_date
    FROM primary_contacts
    SEMI JOIN people USING (user_id)
    JOIN brand_lines USING (user_id)
    JOIN welcomed_orders USING (order_id)
    JOIN segment_catalog
        ON (only_type IS NULL OR subscription_type = only_type)
        AND (barred_types IS NULL OR NOT list_contains(barred_types, subscription_type))
        AND (barred_code IS NULL OR product_code <> barred_code)
    WHERE activation_date + age_days >= (SELECT today FROM settings)
)
SELECT run_date, segment, email, timezone('UTC', min(bounced_at)) AS first_bounced_at
FROM pending
ANTI JOIN (
    SELECT run_date, segment, email AS raw_email FROM pending WHERE product_code = unless_code
) USING (run_date, segment, raw_email)
JOIN hard_bounces ON destination = email
WHERE only_code IS NULL OR product_code = only_code
GROUP BY run_date, segment, email
