-- The export manifest without its paths.
-- uses: staged_export, all_segments
WITH texts AS (
    SELECT
        segment, send_token, count(*) AS n_records,
        '"ChannelType","Address","OptOut","Attributes.md5","Attributes.nombre",'
            || '"Attributes.incluirEnEnvio"' || chr(10)
            || string_agg(format('"{}","{}","{}","{}","{}","{}"',
                channel_type, replace(address, '"', '""'), opt_out,
                email_md5, replace(greeting, '"', '""'), send_token) || chr(10), '') AS whole
    FROM staged_export SEMI JOIN all_segments USING (segment)
    GROUP BY segment, send_token
)
SELECT
    segment, project_id, send_token, n_records, length(whole) AS n_chars, strlen(whole) AS n_bytes
FROM texts JOIN segment_catalog USING (segment)
