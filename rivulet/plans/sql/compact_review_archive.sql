-- Compaction changes files, never rows: the archive's rows as a multiset.
SELECT archive_day, file_name, url, score, post_time, processing_time FROM review_archive
