WITH mentions (field, code, segment) AS (
    SELECT 'subscription_type', subscription_type, NULL FROM subscriptions
    UNION ALL SELECT 'product_code', product_code, NULL FROM order_lines
    UNION ALL SELECT 'subscription_type', only_type, segment FROM segment_catalog
    UNION ALL SELECT 'subscription_type', unnest(barred_types), segment FROM segment_catalog
    UNION ALL
    SELECT 'product_code', unnest([only_code, barred_code, unless_code]), segment
    FROM segment_catalog
)
SELECT
    field, code, count(*) - count(segment) AS n_rows,
    list_sort(list_distinct(list(segment))) AS segments
FROM mentions
WHERE code IS NOT NULL
GROUP BY field, code
