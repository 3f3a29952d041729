-- uses: past_sends
WITH sizes AS (
    SELECT segment, count(email) AS n FROM segment_catalog LEFT JOIN past_sends USING (segment)
    GROUP BY segment
),
shared AS (
    SELECT a.segment AS segment_a, b.segment AS segment_b, count(*) AS n
    FROM past_sends a JOIN past_sends b USING (run_date, email)
    GROUP BY ALL
)
SELECT
    a.segment AS segment_a, b.segment AS segment_b, a.n AS n_a, b.n AS n_b,
    coalesce(shared.n, 0) AS n_both, n_both / nullif(a.n + b.n - n_both, 0) AS jaccard
FROM sizes a
JOIN sizes b ON a.segment < b.segment
LEFT JOIN shared ON shared.segment_a = a.segment AND shared.segment_b = b.segment
