-- uses: completed_audiences, dated_catalog, settings
SELECT
    run_date, segment,
    'EMAIL' AS channel_type,
    lower(trim(email, blank)) AS address,
    'NONE' AS opt_out,
    md5(address) AS email_md5,
    coalesce(trim(greeting, blank), '') AS greeting,
    send_token
FROM completed_audiences
JOIN dated_catalog USING (run_date, segment)
JOIN settings ON run_date >= today - 2
