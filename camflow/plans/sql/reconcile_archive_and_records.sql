, r AS (SELECT frame_path AS path, count(*) AS record_rows FROM frame_records GROUP BY 1),
o AS (SELECT path, length AS object_length FROM archive_objects),
j AS (SELECT coalesce(r.path, o.path) AS path, r.record_rows, o.object_length FROM r FULL OUTER JOIN o USING (path)),
n AS (
  SELECT *, CASE WHEN regexp_full_match(path, 'gs://frames-archive-example/temp/df/out-\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}-\d{2}-bytes-(\d+)-rand-[a-zA-Z0-9]{8}\.jpg')
                  AND try_strptime(regexp_extract(path, 'out-(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') IS NOT NULL
             THEN try_cast(regexp_extract(path, '-bytes-(\d+)-rand-', 1) AS BIGINT) END AS name_bytes
  FROM j
)
SELECT path, coalesce(record_rows, 0) AS record_rows, object_length, name_bytes,
       CASE WHEN object_length IS NULL THEN 'missing_object' WHEN record_rows IS NULL THEN 'orphan_object'
            WHEN name_bytes IS NULL OR name_bytes <> object_length THEN 'size_mismatch' ELSE 'ok' END AS status
FROM n
