-- The hourly table without rows appended twice.
SELECT DISTINCT url, num_reviews, avg_score, date::TIMESTAMP AS date FROM url_hourly_stats
