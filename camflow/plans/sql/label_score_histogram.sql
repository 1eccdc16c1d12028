, present AS (SELECT c.* FROM chosen c WHERE message_id IN (SELECT message_id FROM frame_messages)),
l AS (SELECT unnest(label_annotations) AS x FROM present)
SELECT x.description AS description, floor(x.score::DOUBLE * 20) / 20 AS bin_start, count(*) AS n_labels
FROM l WHERE x.score IS NOT NULL GROUP BY 1, 2
