-- uses: checked_records, staged_export, daily_gates, settings
WITH imports AS (
    SELECT project_id, send_token, address, greeting, opt_out, imported_at FROM endpoints
    UNION ALL
    SELECT project_id, send_token, address, greeting, opt_out, staged_at
    FROM checked_records
    WHERE verdict = 'ok'
    UNION ALL
    SELECT project_id, send_token, address, greeting, opt_out, (SELECT as_of FROM settings)
    FROM staged_export JOIN segment_catalog USING (segment)
    WHERE contains(address, '@') AND (SELECT may_run FROM daily_gates)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY project_id, send_token, address
        ORDER BY imported_at DESC, greeting DESC NULLS LAST, opt_out DESC NULLS LAST
    ) = 1 AS wins
    FROM imports
)
SELECT
    project_id, address, count(DISTINCT send_token) AS n_tokens,
    timezone('UTC', min(imported_at)) AS first_imported_at,
    timezone('UTC', max(imported_at)) AS last_imported_at,
    bool_or(wins) AS in_store
FROM ranked
WHERE opt_out = 'ALL'
GROUP BY project_id, address
