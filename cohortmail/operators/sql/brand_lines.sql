-- The order lines of the brand's products.
SELECT order_id, recipient_id AS user_id, product_code
FROM order_lines
WHERE product LIKE '%PRODUCTO_MARCA%'
