-- One hour (2025-03-06, hour 9 of post time) from the 20250306 archive folder.
SELECT url, count(*) AS num_reviews, avg(score) AS avg_score, TIMESTAMP '2025-03-06 09:00:00' AS date
FROM review_archive
WHERE archive_day = '20250306' AND hour(epoch_ms(post_time)) = 9
  AND url IS NOT NULL AND score IS NOT NULL
GROUP BY url
