-- Each day's audiences, with the fallback recipients where nobody is due.
-- uses: audience_backfill, dated_catalog, settings
SELECT *, false AS is_fallback FROM audience_backfill
UNION ALL
SELECT
    run_date, segment,
    coalesce(lower(trim(staff.email, (SELECT blank FROM settings))), ''),
    coalesce(staff.name, ''),
    true
FROM (
    SELECT run_date, segment, unnest((SELECT list(f) FROM fallback_recipients f)) AS staff
    FROM dated_catalog ANTI JOIN audience_backfill USING (run_date, segment)
)
