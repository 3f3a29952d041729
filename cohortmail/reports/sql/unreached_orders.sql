-- uses: eligible_lines, welcomed_orders, brand_lines, people, primary_contacts
WITH to_people AS (SELECT * FROM brand_lines SEMI JOIN people USING (user_id)),
to_contacts AS (SELECT order_id, email FROM to_people JOIN primary_contacts USING (user_id))
SELECT order_id, min(activation_date) AS activation_date, CASE
    WHEN order_id IN (SELECT order_id FROM to_contacts WHERE email IS NOT NULL) THEN 'bounced'
    WHEN order_id IN (SELECT order_id FROM to_contacts) THEN 'no_address'
    WHEN order_id IN (SELECT order_id FROM to_people) THEN 'no_contact'
    WHEN order_id IN (SELECT order_id FROM brand_lines) THEN 'no_person'
    WHEN order_id IN (SELECT order_id FROM order_lines) THEN 'no_brand_line'
    ELSE 'no_line'
END AS reason
FROM welcomed_orders ANTI JOIN eligible_lines USING (order_id)
GROUP BY order_id
