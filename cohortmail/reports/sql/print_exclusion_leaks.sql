-- uses: due_lines, rule_matches, past_sends
SELECT run_date, segment, email, list_sort(list(DISTINCT raw_email)) AS raw_emails
FROM due_lines
SEMI JOIN past_sends USING (run_date, segment, email)
SEMI JOIN (SELECT * FROM rule_matches WHERE has_excluding_code) USING (run_date, segment, email)
GROUP BY ALL
