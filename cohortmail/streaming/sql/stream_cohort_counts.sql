-- uses: welcomed_orders
SELECT activation_date, order_type, count(*) AS n_orders, count(*) FILTER (is_late) AS n_late
FROM (
    SELECT activation_date, order_type, order_id, bool_and(coalesce(
        loaded_at > timezone('America/Santiago', activation_date + 1 + TIME '05:16'), false
    )) AS is_late
    FROM welcomed_orders
    GROUP BY ALL
)
GROUP BY ALL
