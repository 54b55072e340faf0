-- Reviews per URL and score value over the whole archive.
SELECT url, score, count(*) AS num_reviews FROM review_archive
WHERE url IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2
