-- The non-blank lines of the uploaded files, split into fields. Line 0 is the header.
SELECT * EXCLUDE (line),
       [
           CASE WHEN regexp_full_match(field, '".*"') THEN replace(field[2:-2], '""', '"')
                ELSE field END
           FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1)
       ] AS fields
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM (
        SELECT file_id,
               [
                   line FOR line IN regexp_split_to_array(ltrim(csv_text, chr(65279)), '\r?\n')
                   IF trim(line) <> ''
               ] AS lines
        FROM upload_files
    )
)
