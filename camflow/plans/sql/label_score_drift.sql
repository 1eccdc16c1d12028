, l AS (SELECT camera_id, date_trunc('week', (event_timestamp AT TIME ZONE 'UTC'))::DATE AS week_start,
               unnest(label_annotations) AS x FROM labeled),
w AS (SELECT camera_id, x.description AS description, week_start, count(*) AS n_labels, avg(x.score::DOUBLE) AS mean_score
      FROM l WHERE x.score IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.camera_id, a.description, a.week_start, a.n_labels, a.mean_score, b.mean_score AS prev_mean_score,
       a.mean_score - b.mean_score AS delta
FROM w a LEFT JOIN w b ON a.camera_id IS NOT DISTINCT FROM b.camera_id AND a.description IS NOT DISTINCT FROM b.description
  AND b.week_start = a.week_start - INTERVAL 7 DAY
