-- An audience defined in SQL: everyone who receives a line of an order renewed seven days ago.
-- Start from the few orders that matter, and cut each large table down to their distinct ids before
-- dropping its repeated rows. The hints let Spark split a bulk order or a busy account over tasks.
-- Semi joins or REBALANCE hints in their place would keep many days from sharing one run.
WITH renewals AS (
    SELECT /*+ REPARTITION */ DISTINCT order_id
    FROM subscriptions
    WHERE order_type = 'RENOVACION' AND CAST(activated_at AS DATE) = date_sub(:run_date, 7)
),
recipients AS (
    SELECT /*+ REPARTITION */ DISTINCT recipient_id AS user_id
    FROM order_lines JOIN renewals USING (order_id)
),
addresses AS (
    SELECT /*+ REPARTITION */ DISTINCT user_id, email
    FROM contacts JOIN recipients USING (user_id)
    WHERE contact_type = '03'
),
people AS (
    SELECT /*+ REPARTITION */ DISTINCT user_id, name FROM users JOIN recipients USING (user_id)
)
SELECT DISTINCT email AS address, name FROM addresses JOIN people USING (user_id);
