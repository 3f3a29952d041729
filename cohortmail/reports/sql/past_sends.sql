-- Each mail of the history once.
-- uses: audience_backfill
SELECT DISTINCT run_date, segment, email FROM audience_backfill
