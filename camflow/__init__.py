"""camflow: Spark jobs for streams and archives of timestamped camera frames.

Frames travel from cameras through a message log to a labeling service, an
object archive and a frames table. The package turns that flow into Spark
DataFrame jobs: validate event times, name and archive each frame, attach
labels, flag target classes (cars and trucks by default), append one record
per frame to a partitioned table, and run the reports built on top of it.

Layout:

- ``functions``: Column -> Column building blocks (times, names, labels,
  sampling, payload checks, legacy label text).
- ``sources`` / ``sinks``: explicit-schema readers and restart-safe writers.
- ``operators``: DataFrame -> DataFrame jobs.
- ``streaming``: Structured Streaming versions of the ingestion and monitors.
- ``plans``: one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
