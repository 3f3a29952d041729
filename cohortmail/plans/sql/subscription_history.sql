WITH loads AS (
    SELECT
        order_id, timezone('UTC', loaded_at) AS valid_from,
        doc_state, activated_at, status, order_type, subscription_type,
        (doc_state, activated_at, status, order_type, subscription_type) AS state
    FROM subscriptions
    QUALIFY row_number() OVER (
        PARTITION BY order_id, loaded_at
        ORDER BY doc_state DESC NULLS LAST, activated_at DESC NULLS LAST, status DESC NULLS LAST,
            order_type DESC NULLS LAST, subscription_type DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT * FROM loads
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    order_id, (row_number() OVER in_turn)::INTEGER AS version_no,
    doc_state, activated_at, status, order_type, subscription_type,
    valid_from, lead(valid_from) OVER in_turn AS valid_to
FROM changes
WINDOW in_turn AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
