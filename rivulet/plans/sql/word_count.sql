-- Occurrences of every distinct word, case-sensitive.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z'']+')) AS word FROM text_lines)
GROUP BY word
