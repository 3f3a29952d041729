-- uses: audience_backfill
SELECT run_date, segment, email, count(*) AS n_rows, count(DISTINCT [greeting]) AS n_greetings
FROM audience_backfill
GROUP BY ALL
HAVING count(*) > 1
