-- Once every text file has arrived, the running counts equal the batch word count.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z'']+')) AS word FROM text_lines)
GROUP BY word
