-- uses: eligible_lines
WITH RECURSIVE
days AS (SELECT DISTINCT email, activation_date AS day FROM eligible_lines),
sequences AS (
    SELECT email, 1 AS sequence_no, min(day) AS start_date FROM days GROUP BY email
    UNION ALL
    SELECT email, sequence_no + 1, min(day)
    FROM sequences JOIN days USING (email)
    WHERE day > start_date + 19
    GROUP BY email, sequence_no
)
SELECT email, sequence_no, start_date, max(day) AS last_activation, count(*) - 1 AS n_restarts
FROM sequences JOIN days USING (email)
WHERE day BETWEEN start_date AND start_date + 19
GROUP BY email, sequence_no, start_date
