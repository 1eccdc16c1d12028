, present AS (SELECT c.* FROM chosen c WHERE message_id IN (SELECT message_id FROM frame_messages)),
d AS (SELECT DISTINCT message_id, unnest(label_annotations).description AS description FROM present)
SELECT a.description AS description_a, b.description AS description_b, count(*) AS n_frames
FROM d a JOIN d b ON a.message_id = b.message_id AND encode(a.description) < encode(b.description)
GROUP BY 1, 2
