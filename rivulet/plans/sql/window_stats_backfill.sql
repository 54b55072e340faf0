-- 300-second window statistics from the archive with post time as event time.
SELECT time_bucket(INTERVAL 300 SECOND, epoch_ms(post_time)) AS window_start,
       time_bucket(INTERVAL 300 SECOND, epoch_ms(post_time)) + INTERVAL 300 SECOND AS window_end,
       url, count(*) AS num_reviews, avg(score) AS score,
       make_timestamp(min(processing_time) * 1000000) AS first_date,
       make_timestamp(max(processing_time) * 1000000) AS last_date
FROM review_archive
WHERE url IS NOT NULL AND score IS NOT NULL AND post_time IS NOT NULL
GROUP BY 1, 2, 3
