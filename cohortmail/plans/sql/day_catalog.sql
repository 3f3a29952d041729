-- Today's segments with their tokens and their sizes before any fallback.
-- uses: dated_catalog, all_segments, settings
SELECT *, (SELECT count(*) FROM all_segments a WHERE a.segment = c.segment) AS n_recipients
FROM dated_catalog c
WHERE run_date = (SELECT today FROM settings)
