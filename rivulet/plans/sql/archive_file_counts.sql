-- Rows, distinct URLs and post-time range per archive file.
SELECT archive_day, file_name, count(*) AS num_rows, count(DISTINCT url) AS num_urls,
       min(post_time) AS min_post_time, max(post_time) AS max_post_time
FROM review_archive GROUP BY 1, 2
