, present AS (SELECT c.* FROM chosen c WHERE message_id IN (SELECT message_id FROM frame_messages)),
l AS (SELECT message_id, unnest(label_annotations) AS x FROM present)
SELECT x.description AS description, count(DISTINCT message_id) AS n_frames, count(*) AS n_labels,
       avg(x.score::DOUBLE) AS mean_score, max(x.score) AS max_score
FROM l GROUP BY 1
