"""Turns raw documents into encoded training text, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages
but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camflow.llm.decontamination import drop_documents_with_test_items
from camflow.llm.line_dedup import drop_repeated_lines
from camflow.llm.near_duplicates import drop_near_duplicates
from camflow.llm.piece_encoding import encode_texts
from camflow.llm.quality import KEEP_SCORE, fit_quality, score_quality
from camflow.llm.tables import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality network, trained on ``labels``, rejects."""
    net = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, net).where(F.col("score") >= KEEP_SCORE).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated line runs; every document keeps its row."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text")).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return drop_documents_with_test_items(docs, read_table(spark, folder, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the vocabulary piece ids of every text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", good_quality),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_near_duplicates),
    ("decontamination", without_test_items),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name}")
    return docs
