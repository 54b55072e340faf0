-- Loaded hourly rows compared with rows recomputed from the archive, inside both date ranges.
WITH new AS (
  SELECT try_strptime(archive_day, '%Y%m%d') + to_hours(hour(epoch_ms(post_time))) AS date, url,
         count(*) AS num_reviews, avg(score) AS avg_score
  FROM review_archive WHERE url IS NOT NULL AND score IS NOT NULL AND post_time IS NOT NULL
  GROUP BY 1, 2
), loaded AS (SELECT DISTINCT url, num_reviews, avg_score, date::TIMESTAMP AS date FROM url_hourly_stats),
bounds AS (
  SELECT greatest((SELECT min(date) FROM loaded), (SELECT min(date) FROM new)) AS lo,
         least((SELECT max(date) FROM loaded), (SELECT max(date) FROM new)) AS hi
), t AS (
  SELECT date, url, count(*) AS n, min(num_reviews) AS tn, min(avg_score) AS ta
  FROM loaded, bounds WHERE date BETWEEN lo AND hi GROUP BY 1, 2
), nn AS (SELECT new.* FROM new, bounds WHERE date BETWEEN lo AND hi),
j AS (
  SELECT coalesce(t.date, nn.date) AS date, coalesce(t.url, nn.url) AS url, t.n, t.tn, t.ta,
         nn.num_reviews AS new_num_reviews, nn.avg_score AS new_avg_score, nn.url IS NOT NULL AS has_new
  FROM t FULL OUTER JOIN nn ON t.date = nn.date AND t.url = nn.url
), s AS (
  SELECT *, CASE
      WHEN n IS NULL THEN 'missing'
      WHEN n >= 2 THEN 'conflict'
      WHEN NOT has_new THEN 'extra'
      WHEN tn <> new_num_reviews OR ta IS NULL
           OR abs(ta - new_avg_score) > 1e-9 * greatest(abs(ta), abs(new_avg_score)) THEN 'different'
    END AS status
  FROM j
)
SELECT date, url, status, CASE WHEN n = 1 THEN tn END AS table_num_reviews,
       CASE WHEN n = 1 THEN ta END AS table_avg_score, new_num_reviews, new_avg_score
FROM s WHERE status IS NOT NULL
