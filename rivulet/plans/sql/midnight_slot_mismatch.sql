-- Archived rows stored under a different day than their UTC post day.
SELECT archive_day, strftime(epoch_ms(post_time), '%Y%m%d') AS post_day, count(*) AS num_rows
FROM review_archive
WHERE post_time IS NOT NULL AND archive_day <> strftime(epoch_ms(post_time), '%Y%m%d')
GROUP BY 1, 2
