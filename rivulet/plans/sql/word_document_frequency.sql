-- For every word: files holding it and total occurrences.
SELECT word, count(DISTINCT file_path) AS num_files, count(*) AS count
FROM (SELECT file_path, unnest(regexp_extract_all(value, '[A-Za-z'']+')) AS word FROM text_lines)
GROUP BY word
