-- uses: primary_contacts, people, brand_lines, welcomed_orders
SELECT DISTINCT
    user_id, order_id, raw_email, email, name, activation_date, subscription_type, product_code
FROM primary_contacts
JOIN people USING (user_id)
JOIN brand_lines USING (user_id)
JOIN welcomed_orders USING (order_id)
WHERE email IS NOT NULL AND email NOT IN (SELECT destination FROM hard_bounces)
