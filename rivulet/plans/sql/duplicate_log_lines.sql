-- Texts stored on two or more lines of the same log file.
SELECT file_path, value, count(*) AS occurrences, min(line_no) AS first_line_no
FROM log_lines GROUP BY 1, 2 HAVING count(*) >= 2
