-- Occurrences of each word within each file.
SELECT file_path, word, count(*) AS count
FROM (SELECT file_path, unnest(regexp_extract_all(value, '[A-Za-z'']+')) AS word FROM text_lines)
GROUP BY 1, 2
