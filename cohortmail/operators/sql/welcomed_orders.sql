-- The subscription rows that start a sequence.
SELECT *, activated_at::DATE AS activation_date
FROM subscriptions
WHERE doc_state = 'CO' AND status = 'ACTIVO' AND order_type IN ('NUEVO', 'RENOVACION')
    AND activated_at IS NOT NULL
