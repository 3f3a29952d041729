-- uses: all_segments, rule_matches
SELECT segment, email, max(greeting) AS greeting
FROM all_segments
ANTI JOIN (SELECT * FROM rule_matches WHERE has_excluding_code) USING (run_date, segment, email)
WHERE email NOT IN (SELECT lower(trim(destination, ' ')) FROM hard_bounces)
GROUP BY segment, email
