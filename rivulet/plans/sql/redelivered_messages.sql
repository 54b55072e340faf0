-- Message ids delivered more than once.
SELECT message_id, min(publish_time)::TIMESTAMP AS publish_time, count(*) AS deliveries
FROM review_messages GROUP BY message_id HAVING count(*) >= 2
