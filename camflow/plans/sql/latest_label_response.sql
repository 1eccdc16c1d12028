SELECT k.message_id, c.chosen_request_id, k.n_calls, k.n_failed, f.error.code AS last_error_code, c.label_annotations
FROM call_counts k
LEFT JOIN chosen c USING (message_id)
LEFT JOIN (SELECT * FROM failed_calls WHERE rn = 1) f USING (message_id)
