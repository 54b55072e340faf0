-- Archive rows without repeats.
SELECT DISTINCT archive_day, file_name, url, score, post_time, processing_time FROM review_archive
