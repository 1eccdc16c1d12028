, d AS (SELECT DISTINCT ON (message_id) message_id, n_bytes, sha256(payload) AS h FROM raw),
b AS (SELECT message_id, n_bytes, list_transform(range(32), lambda k: ('0x' || substr(h, 2 * k + 1, 2))::INT) AS b FROM d),
l AS (
  SELECT message_id, n_bytes,
         list_transform(range(b[1] % 4), lambda i: {'description': ['Car', 'Truck', 'Boat', 'Vehicle', 'Road', 'car'][((b[2] + i) % 6) + 1],
                                                     'score': ((b[3 + i] % 64 + 65) / 128)::FLOAT}) AS label_annotations
  FROM b
)
SELECT message_id, n_bytes, label_annotations,
       len(list_filter(label_annotations, lambda x: x.description IN ('Car', 'Truck') AND x.score::DOUBLE > 0.9::DOUBLE)) > 0 AS is_car
FROM l
