-- uses: audit_export
SELECT project_id, send_token, address, greeting, opt_out, imported_at
FROM (
    SELECT
        project_id, send_token, address, greeting, opt_out,
        timezone('UTC', endpoints.imported_at) AS imported_at
    FROM endpoints
    UNION ALL
    SELECT project_id, send_token, address, greeting, opt_out, run_date + TIME '08:16'
    FROM audit_export JOIN segment_catalog USING (segment)
    WHERE contains(address, '@')
)
QUALIFY row_number() OVER (
    PARTITION BY project_id, send_token, address
    ORDER BY imported_at DESC, greeting DESC NULLS LAST, opt_out DESC NULLS LAST
) = 1
