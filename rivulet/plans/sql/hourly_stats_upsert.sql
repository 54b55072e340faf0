-- The hourly table after replacing every slot the recomputed rows cover.
WITH new AS (
  SELECT url, count(*) AS num_reviews, avg(score) AS avg_score,
         try_strptime(archive_day, '%Y%m%d') + to_hours(hour(epoch_ms(post_time))) AS date
  FROM review_archive WHERE url IS NOT NULL AND score IS NOT NULL AND post_time IS NOT NULL
  GROUP BY url, date
)
SELECT url, num_reviews, avg_score, date::TIMESTAMP AS date FROM url_hourly_stats
WHERE date::TIMESTAMP NOT IN (SELECT date FROM new WHERE date IS NOT NULL)
UNION ALL
SELECT url, num_reviews, avg_score, date FROM new
