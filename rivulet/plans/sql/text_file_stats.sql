-- Per text file: lines, blank lines, word occurrences and distinct words.
WITH per_line AS (
  SELECT file_path, count(*) AS num_lines,
         count(*) FILTER (WHERE regexp_full_match(value, '\s*')) AS num_blank_lines,
         CAST(sum(len(regexp_extract_all(value, '[A-Za-z'']+'))) AS BIGINT) AS num_words
  FROM text_lines GROUP BY file_path
), per_word AS (
  SELECT file_path, count(DISTINCT word) AS num_distinct_words
  FROM (SELECT file_path, unnest(regexp_extract_all(value, '[A-Za-z'']+')) AS word FROM text_lines)
  GROUP BY file_path
)
SELECT p.file_path, num_lines, num_blank_lines, num_words, coalesce(num_distinct_words, 0) AS num_distinct_words
FROM per_line p LEFT JOIN per_word w ON p.file_path = w.file_path
