-- The named queries' default moment and history, and the white space that the export strips.
SELECT
    TIMESTAMPTZ '2024-01-31 08:16:00+00' AS as_of,
    DATE '2024-01-31' AS today,
    DATE '2023-01-01' AS history_start,
    array_to_string(list_transform(
        range(9, 14) || [32, 160, 5760] || range(8192, 8203)
            || [8232, 8233, 8239, 8287, 12288, 65279],
        lambda code: chr(code::INTEGER)), '') AS blank
