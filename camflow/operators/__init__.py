"""DataFrame -> DataFrame jobs over frames, labels, the archive and the legacy table.

- ``validate``: event time and camera of each delivered message, rejects.
- ``responses``: the labeling call that counts for each message.
- ``frames``: archive names, recorded labels, frame records.
- ``annotate``: labeling with a caller-supplied labeler (iterator pandas UDF).
- ``ingest``: archive + table (+ rejects, samples) in one pass, batch or micro-batch.
- ``timelines``: per-camera ordered jobs, split into time buckets.
- ``detections``, ``label_stats``, ``log_quality``: reports.
- ``archive``, ``legacy``, ``merge``, ``redeliveries``, ``dimensions``: helpers and jobs.
"""
