-- Word counts rendered as text lines "word: count".
SELECT word || ': ' || CAST(count(*) AS VARCHAR) AS value
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z'']+')) AS word FROM text_lines)
GROUP BY word
