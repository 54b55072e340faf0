-- Total score and count per slot and URL, computed apart and joined by key.
WITH rows AS (
  SELECT try_strptime(archive_day, '%Y%m%d') + to_hours(hour(epoch_ms(post_time))) AS date, url, score
  FROM review_archive WHERE url IS NOT NULL AND score IS NOT NULL AND post_time IS NOT NULL
), totals AS (SELECT date, url, sum(score) AS total_score FROM rows GROUP BY 1, 2),
counts AS (SELECT date, url, count(*) AS num_reviews FROM rows GROUP BY 1, 2)
SELECT coalesce(t.date, c.date) AS date, coalesce(t.url, c.url) AS url, t.total_score, c.num_reviews,
       t.total_score / c.num_reviews AS avg_score
FROM totals t FULL OUTER JOIN counts c ON t.date IS NOT DISTINCT FROM c.date AND t.url = c.url
