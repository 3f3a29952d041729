-- Each different name, in title case and as a greeting.
SELECT name, title_name, if(name = '', '', title_name || '; ') AS greeting
FROM (
    SELECT name, if(name = '', '', array_to_string(list_transform(
        regexp_extract_all(name, '[\pL\pN]+|[^\pL\pN]+'),
        lambda run: if(regexp_matches(run, '[\pL\pN]'), upper(run[1]) || lower(run[2:]), run)
    ), '')) AS title_name
    FROM (SELECT DISTINCT name FROM users)
)
