-- Per URL over the whole archive: count, mean score, first and last post time.
SELECT url, count(*) AS num_reviews, avg(score) AS avg_score,
       epoch_ms(min(post_time)) AS first_post, epoch_ms(max(post_time)) AS last_post
FROM review_archive WHERE url IS NOT NULL AND score IS NOT NULL GROUP BY url
