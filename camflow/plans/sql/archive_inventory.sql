, p AS (
  SELECT *, CASE WHEN regexp_full_match(path, 'gs://frames-archive-example/temp/df/out-(\d{4}-\d{2}-\d{2})_(\d{2})-(\d{2})-(\d{2})-\d{2}-bytes-(\d+)-rand-[a-zA-Z0-9]{8}\.jpg')
      THEN try_strptime(regexp_extract(path, 'out-(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') END AS ts
  FROM archive_objects
)
SELECT ts::DATE AS frame_date, count(*) AS n_objects, sum(length)::BIGINT AS total_length,
       count(*) FILTER (WHERE length = 0) AS n_empty, min(modificationTime) AS first_upload, max(modificationTime) AS last_upload
FROM p GROUP BY 1
