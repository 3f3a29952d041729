-- The lines that put an address into a segment's audience, on any day.
-- uses: rule_matches
SELECT *
FROM rule_matches due
WHERE has_required_code AND NOT EXISTS (
    SELECT 1
    FROM rule_matches other
    WHERE other.has_excluding_code
        AND other.segment = due.segment
        AND other.run_date = due.run_date
        AND other.email = due.raw_email
)
