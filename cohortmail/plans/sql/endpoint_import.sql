-- uses: checked_records
SELECT project_id, send_token, address, greeting, opt_out, timezone('UTC', instant) AS imported_at
FROM (
    SELECT project_id, send_token, address, greeting, opt_out, imported_at AS instant FROM endpoints
    UNION ALL
    SELECT project_id, send_token, address, greeting, opt_out, staged_at
    FROM checked_records
    WHERE verdict = 'ok'
)
QUALIFY row_number() OVER (
    PARTITION BY project_id, send_token, address
    ORDER BY instant DESC, greeting DESC NULLS LAST, opt_out DESC NULLS LAST
) = 1
