-- The jobs whose last registered run falls on today's local date.
-- uses: settings
SELECT job
FROM run_registry
WHERE job IS NOT NULL
GROUP BY job
HAVING timezone('America/Santiago', max(last_run_at))::DATE = (SELECT today FROM settings)
