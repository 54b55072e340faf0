-- One row per word occurrence with its 1-based position in the line.
SELECT file_path, line_no, CAST(generate_subscripts(w, 1) AS BIGINT) AS position, unnest(w) AS word
FROM (SELECT file_path, line_no, regexp_extract_all(value, '[A-Za-z'']+') AS w FROM text_lines)
