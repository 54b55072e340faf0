-- 900-second archive windows with no file between the first and last archived window.
WITH starts AS (
  SELECT DISTINCT try_strptime(archive_day || regexp_extract(file_name, '^reviews-([0-9]{4})\.', 1), '%Y%m%d%H%M') AS s
  FROM review_archive
), present AS (SELECT s FROM starts WHERE s IS NOT NULL),
expected AS (
  SELECT unnest(generate_series((SELECT min(s) FROM present), (SELECT max(s) FROM present), INTERVAL 900 SECOND)) AS window_start
)
SELECT window_start, strftime(window_start, '%Y%m%d') AS day
FROM expected WHERE window_start NOT IN (SELECT s FROM present)
