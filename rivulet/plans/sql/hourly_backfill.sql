-- Hourly per-URL count and mean score for every archive slot: archive day plus UTC hour of post time.
SELECT try_strptime(archive_day, '%Y%m%d') + to_hours(hour(epoch_ms(post_time))) AS date,
       url, count(*) AS num_reviews, avg(score) AS avg_score
FROM review_archive
WHERE url IS NOT NULL AND score IS NOT NULL AND post_time IS NOT NULL
GROUP BY 1, 2
