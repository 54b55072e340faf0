WITH tokens AS (SELECT file_path, unnest(regexp_extract_all(value, '[A-Za-z'']+')) AS word FROM text_lines),
counts AS (SELECT file_path, word, count(*) AS count FROM tokens GROUP BY ALL),
files AS (SELECT word, count(*) AS num_files FROM counts GROUP BY word),
total AS (SELECT count(DISTINCT file_path) AS n FROM text_lines),
weighed AS (
  SELECT file_path, word, count, round(count * ln(n / num_files), 6) AS weight
  FROM counts JOIN files USING (word), total WHERE num_files < n)
SELECT file_path, rank, word, count, weight
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY weight DESC, word) AS rank FROM weighed)
WHERE rank <= 10
