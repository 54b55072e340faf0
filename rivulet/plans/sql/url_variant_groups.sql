-- URL spellings that collapse to one lower-cased URL without surrounding spaces or a trailing slash.
WITH per_url AS (
  SELECT url, count(*) AS num_reviews,
         lower(regexp_replace(trim(url, E' \t\n\r'), '/$', '')) AS normalized
  FROM review_archive WHERE url IS NOT NULL AND score IS NOT NULL GROUP BY url
)
SELECT normalized, url, num_reviews FROM per_url
WHERE normalized IN (SELECT normalized FROM per_url GROUP BY normalized HAVING count(*) >= 2)
