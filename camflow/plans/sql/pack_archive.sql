, p AS (
  SELECT *, try_strptime(regexp_extract(path, 'out-(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS taken
  FROM archive_objects
  WHERE regexp_full_match(path, 'gs://frames-archive-example/temp/df/out-\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}-\d{2}-bytes-\d+-rand-[a-zA-Z0-9]{8}\.jpg')
    AND length > 0 AND length = try_cast(regexp_extract(path, '-bytes-(\d+)-rand-', 1) AS BIGINT)
)
SELECT arg_min(path, {'at': modificationTime, 'path': path}) AS path, taken AT TIME ZONE 'UTC' AS event_timestamp, taken::DATE AS event_date,
       count(*) AS n_copies, any_value(length) AS n_bytes, content
FROM p WHERE taken IS NOT NULL GROUP BY taken, content
