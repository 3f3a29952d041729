-- uses: every_audience
SELECT run_date, segment, email, max(greeting) AS greeting FROM every_audience GROUP BY ALL
