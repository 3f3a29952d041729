-- Each staged record once, with its six decoded fields and its verdict.
WITH decoded AS (
    SELECT DISTINCT *, if(
        regexp_full_match(csv_text, '"([^"]|"")*"(,"([^"]|"")*"){5}'),
        list_transform(
            regexp_extract_all(csv_text, '"((?:[^"]|"")*)"', 1),
            lambda field: replace(field, '""', '"')),
        NULL) AS fields
    FROM staged_records
    WHERE record_no <> 0
)
SELECT
    file_name, record_no, project_id, staged_at,
    fields[2] AS address, fields[3] AS opt_out, fields[5] AS greeting, fields[6] AS send_token,
    CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN fields[1] <> 'EMAIL' THEN 'bad_channel'
        WHEN NOT contains(fields[2], '@') THEN 'bad_address'
        WHEN fields[4] <> md5(fields[2]) THEN 'bad_md5'
        WHEN NOT regexp_full_match(fields[6], '[0-9a-f]{32}') THEN 'bad_token'
        ELSE 'ok'
    END AS verdict
FROM decoded
