-- The 100 most frequent words, ties by word.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z'']+')) AS word FROM text_lines)
GROUP BY word ORDER BY rank LIMIT 100
