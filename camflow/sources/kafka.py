"""Read the message log from Kafka instead of Parquet files.

Spark's Kafka source returns ``key, value, topic, partition, offset,
timestamp`` and, with ``includeHeaders``, ``headers`` (an array of
``(key string, value binary)``). ``messages_from_kafka_rows`` maps that shape
to the log schema, so every job downstream runs unchanged: the record key (or
``topic:partition:offset`` when there is none) becomes the message id, the
value the payload, the headers the attributes, and the broker timestamp the
publish time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def messages_from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Kafka source rows as ``message_id, payload, attributes, publish_time``."""
    position = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    headers = F.coalesce(F.col("headers"), F.array())
    attributes = F.map_from_entries(
        F.transform(headers, lambda h: F.struct(h["key"].alias("key"), h["value"].cast("string").alias("value")))
    )
    return rows.select(
        F.coalesce(F.col("key").cast("string"), position).alias("message_id"),
        F.coalesce(F.col("value"), F.lit(b"").cast("binary")).alias("payload"),
        attributes.alias("attributes"),
        F.col("timestamp").alias("publish_time"),
    )


def stream_messages_from_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                               max_offsets_per_trigger: int | None = None,
                               starting_offsets: str = "earliest") -> DataFrame:
    """Stream the message log from a Kafka topic (needs Spark's Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("includeHeaders", "true")
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return messages_from_kafka_rows(reader.load())
