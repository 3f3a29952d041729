-- uses: due_lines, past_sends
SELECT
    run_date, segment, email,
    timezone('UTC', min(arrival)) AS first_arrival,
    count(DISTINCT order_id) AS n_orders,
    (timezone('America/Santiago', min(arrival))::DATE - run_date)::INTEGER AS days_late
FROM due_lines
JOIN (SELECT order_id, min(loaded_at) AS arrival FROM subscriptions GROUP BY ALL) USING (order_id)
SEMI JOIN past_sends USING (run_date, segment, email)
GROUP BY run_date, segment, email
HAVING bool_and(coalesce(arrival > timezone('America/Santiago', run_date + TIME '05:16'), false))
