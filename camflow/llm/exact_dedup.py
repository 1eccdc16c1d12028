"""Exact duplicates of documents, with frequent texts settled without a shuffle.

A few texts may make up a large share of a crawl (error pages, cookie
notices). Shuffling by text would send all copies of such a text to one task.
So the frequent texts are found first, with a mergeable Misra-Gries sketch of
bounded size; their exact counts and first documents are computed by partial
aggregation and broadcast, and their copies are marked where they are read.
All other texts are rare by construction and go through an ordinary shuffle
of digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camflow.llm.tables import read_table, stored

# Counters of a frequency sketch: a text held by more than about 1 in 2,000
# documents cannot be missed.
SKETCH_COUNTERS = 8192
# Frequent texts broadcast at most: 40 bytes each.
MAX_FREQUENT = 4096
# Sketches are merged in this many groups before the last merge.
SKETCH_GROUPS = 64


def normalised_text(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Exact ``digest, keep_id, group_size`` of the digests that a Misra-Gries
    sketch over all rows reports as frequent (at most MAX_FREQUENT rows)."""
    keyed = digests.withColumn("key", F.xxhash64("digest"))
    candidates = (
        keyed.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("part"))
        .agg(F.expr(f"approx_top_k_accumulate(key, {SKETCH_COUNTERS})").alias("sketch"))
        # A constant key: sketches of empty partitions cannot be merged, and groups have none.
        .groupBy(F.lit("all"))
        .agg(F.expr(f"approx_top_k_combine(sketch, {SKETCH_COUNTERS})").alias("sketch"))
        .select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {MAX_FREQUENT})")).alias("found"))
        .where("found.item is not null")
        .select(F.col("found.item").alias("key"))
    )
    return (
        keyed.join(F.broadcast(candidates), "key", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal up to runs of white space.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. ``keep_id`` is the smallest id of the group; its row stays.
    Null texts count as empty. Rows without an id are compared too and stay
    only if no row of their group has an id. Repeated rows with the same id
    all carry the same result. Other input columns are ignored.
    """
    digests = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(normalised_text(F.col(text_col)), 256)).alias("digest")),
        "text_digests",
    )
    marked = digests.join(F.broadcast(frequent_digests(digests)), "digest", "left")
    copies = Window.partitionBy("digest")
    rare = (
        marked.where(F.col("group_size").isNull())
        .withColumn("keep_id", F.min("doc_id").over(copies))
        .withColumn("group_size", F.count("*").over(copies))
    )
    return (
        marked.where(F.col("group_size").isNotNull())
        .unionByName(rare)
        .select(
            "doc_id", "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))


DUPLICATE_DOCUMENTS_SQL = r"""
with texts as (
  select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as body from documents
)
select doc_id, min(doc_id) over w as keep_id, count(*) over w as group_size,
       doc_id = min(doc_id) over w as kept, sha256(body) as text_sha256
from texts window w as (partition by body)
"""
