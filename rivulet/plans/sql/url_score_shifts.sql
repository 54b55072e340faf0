WITH scores AS (SELECT archive_day AS day, url, score FROM review_archive WHERE url IS NOT NULL AND score IS NOT NULL),
levels AS (
  SELECT DISTINCT day, url,
    count(*) OVER day AS n, avg(score) OVER day AS mean, count(*) OVER earlier AS m, avg(score) OVER earlier AS earlier_mean,
    var_pop(score) OVER so_far AS v, min(score) OVER so_far < max(score) OVER so_far AS varied
  FROM scores
  WINDOW day AS (PARTITION BY url, day),
    so_far AS (PARTITION BY url ORDER BY day::INT RANGE UNBOUNDED PRECEDING),
    earlier AS (PARTITION BY url ORDER BY day::INT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
shifts AS (
  SELECT *, CASE WHEN varied THEN round((mean - earlier_mean) / sqrt(v * (1 / n + 1 / m)), 6) END AS z
  FROM levels WHERE m > 0)
SELECT day, url, n AS num_reviews, mean AS avg_score, earlier_mean AS earlier_avg_score, z, coalesce(abs(z) > 3, false) AS shifted
FROM shifts
