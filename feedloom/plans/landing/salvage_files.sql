WITH {{feed_files}},
rejected AS (
    SELECT file_path, source, regexp_replace(hex(body), '^EFBBBF', '') AS digits FROM feed_files
    WHERE file_path IN (SELECT file_path FROM ({{file_load_gate}}) WHERE verdict <> 'ok')
),
decoded AS (
    SELECT file_path, coalesce(TRY(decode(unhex(digits))), array_to_string(
               list_transform(regexp_extract_all(digits, '..'), lambda byte: chr(('0x' || byte)::INTEGER)), '')) AS text
    FROM rejected
),
texts AS (
    SELECT *, regexp_extract(text, '[^\r\n]+') AS first_line,
           CASE WHEN len(string_split(first_line, ';')) > len(string_split(first_line, ',')) THEN ';' ELSE ',' END AS separator
    FROM decoded
),
fields AS (SELECT * FROM ({{csv_fields}}) WHERE NOT broken),
{{source_headers}},
positions AS (
    SELECT file_path, common, min(column_no) AS column_no
    FROM fields JOIN rejected USING (file_path) JOIN source_headers USING (source)
    WHERE record_no = 0 AND lower(text) = lower(header) AND strlen(text) = length(text)
    GROUP BY file_path, common
),
widths AS (SELECT file_path, count(*) AS width FROM fields WHERE record_no = 0 GROUP BY file_path),
cells AS (
    SELECT * FROM fields JOIN positions USING (file_path, column_no) JOIN widths USING (file_path)
    WHERE record_no > 0 AND n_fields <= width
),
common_rows AS ({{common_from_cells}}),
{{judged_rows}}
SELECT file_path, record_no, {{twelve_columns}} FROM valid_rows
