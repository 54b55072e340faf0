-- Per archive day and URL: count, mean, lowest and highest score.
SELECT archive_day AS day, url, count(*) AS num_reviews, avg(score) AS avg_score,
       min(score) AS min_score, max(score) AS max_score
FROM review_archive WHERE url IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2
