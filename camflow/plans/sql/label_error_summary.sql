, ok AS (SELECT message_id, max(requested_at) AS last_ok FROM label_responses
         WHERE error IS NULL AND label_annotations IS NOT NULL GROUP BY 1)
SELECT r.error.code AS error_code, (r.requested_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_calls,
       count(DISTINCT r.message_id) AS n_messages,
       count(DISTINCT r.message_id) FILTER (WHERE ok.last_ok > r.requested_at) AS n_recovered
FROM label_responses r LEFT JOIN ok USING (message_id)
WHERE r.error IS NOT NULL GROUP BY 1, 2
