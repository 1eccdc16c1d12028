, present AS (SELECT c.* FROM chosen c WHERE message_id IN (SELECT message_id FROM frame_messages)),
t AS (SELECT unnest([0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95]::DOUBLE[]) AS threshold)
SELECT t.threshold,
       (SELECT count(*) FROM present p WHERE len(list_filter(p.label_annotations, lambda x: x.description IN ('Car', 'Truck')
          AND x.score IS NOT NULL AND x.score::DOUBLE > t.threshold)) > 0) AS n_flagged,
       (SELECT count(*) FROM present) AS n_frames
FROM t
