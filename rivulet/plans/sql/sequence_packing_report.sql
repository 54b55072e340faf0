WITH held AS (SELECT run_id, doc_id, num_tokens FROM packed_pieces JOIN packed_sequences USING (sequence_id)),
docs AS (SELECT run_id, doc_id, sum(num_tokens) AS tokens FROM held GROUP BY ALL)
SELECT run_id, count(*) AS num_sequences,
  1 - coalesce((SELECT sum(num_tokens) FROM held WHERE held.run_id = s.run_id), 0) / nullif(sum(max_tokens), 0) AS padding_share,
  (SELECT max(tokens)::BIGINT FROM docs WHERE docs.run_id = s.run_id) AS longest_doc_tokens
FROM packed_sequences s GROUP BY run_id
