, p AS (
  SELECT path, length, sha256(content) AS h,
         try_strptime(regexp_extract(path, 'out-(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS ts,
         try_cast(regexp_extract(path, '-bytes-(\d+)-rand-', 1) AS BIGINT) AS name_bytes
  FROM archive_objects
  WHERE regexp_full_match(path, 'gs://frames-archive-example/temp/df/out-\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}-\d{2}-bytes-\d+-rand-[a-zA-Z0-9]{8}\.jpg')
),
b AS (SELECT *, list_transform(range(32), lambda k: ('0x' || substr(h, 2 * k + 1, 2))::INT) AS b FROM p WHERE ts IS NOT NULL AND name_bytes IS NOT NULL),
l AS (
  SELECT *, list_transform(range(b[1] % 4), lambda i: {'description': ['Car', 'Truck', 'Boat', 'Vehicle', 'Road', 'car'][((b[2] + i) % 6) + 1],
                                                     'score': ((b[3 + i] % 64 + 65) / 128)::FLOAT}) AS la
  FROM b
)
SELECT path AS frame_path, ts::TIMESTAMPTZ AS event_timestamp, name_bytes, length AS n_bytes,
       len(list_filter(la, lambda x: x.description IN ('Car', 'Truck') AND x.score::DOUBLE > 0.9::DOUBLE)) > 0 AS is_car,
       to_json(la)::VARCHAR AS labels
FROM l
