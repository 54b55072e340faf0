WITH tokens AS (
  SELECT lower(unnest(regexp_extract_all(value, '[A-Za-z'']+'))) AS word, file_path, line_no FROM text_lines)
SELECT word, file_path, count(*) AS count, list_sort(list(DISTINCT line_no)) AS lines
FROM tokens GROUP BY word, file_path
