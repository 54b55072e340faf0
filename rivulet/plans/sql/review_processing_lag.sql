-- Hourly lag between posting and archive processing.
SELECT date_trunc('hour', make_timestamp(processing_time * 1000000)) AS hour, count(*) AS num_reviews,
       avg(processing_time - post_time / 1000.0) AS avg_lag_s, max(processing_time - post_time / 1000.0) AS max_lag_s,
       count(*) FILTER (WHERE processing_time - post_time / 1000.0 < 0) AS num_negative
FROM review_archive WHERE post_time IS NOT NULL GROUP BY 1
