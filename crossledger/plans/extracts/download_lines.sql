-- The header and the non-empty lines of each download; fields is null where the quoting is broken.
SELECT file_id, downloaded_at, CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
       ) END AS fields
FROM (
    SELECT file_id, downloaded_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
          FROM bop_downloads)
)
WHERE line_no = 1 OR line <> ''
