"""Mix sources of text to target amounts of words by entropy balancing.

Every source gets a target number of words. Among all document rates that
reach the targets, the mix takes the ones nearest to "each document once": it
minimises the sum of ``(size + overhead) * (r log r - r + 1)`` under
``sum(size * r) = target`` per source and ``0 <= r <= most``. The solution is an
exponential tilt, ``r = min(most, exp(l * size / (size + overhead)))``, with one
multiplier ``l`` per source. The multipliers solve the convex dual by Newton's
method; each iteration is one aggregation over the counts of document sizes,
so a source's share of the rows does not matter.

Rates become whole copies by sequential Poisson sampling: a document gets the
whole part of its rate, and the remaining words of its source go to the
documents whose hash is smallest relative to their fraction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camflow.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# Words added to every size where distances are weighed: short documents are seldom repeated or dropped.
OVERHEAD = 200
# A source counts as solved within this share of its target.
PRECISION = 1e-7
MOST_STEPS = 100
# Documents queue for the remaining words by a number of three digits of this many bits.
DIGIT_BITS, DIGITS = 12, 3
EXACT = "decimal(38,6)"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source, source_size``, one row per source).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    all words by weight. No target exceeds ``most`` times its source; the excess
    is shared again among the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("__weight", weight).withColumn("__full", F.col("source_size") * F.lit(float(most)))
    filling = Window.orderBy(F.col("__full") / F.col("__weight"), F.col("source").isNull(), "source")
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everyone = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Words per weight if all sources up to here were full: largest where the full ones end.
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("__full").over(earlier), F.lit(0.0))) / F.sum("__weight").over(later)
    return (
        weighed.withColumn("__level", level)
        .withColumn("target", F.least("__full", F.col("__weight") * F.max("__level").over(everyone)))
        .drop("__weight", "__full", "__level")
    )


def _rate(tilt: Column, size: Column, most: float, overhead: float) -> Column:
    return F.least(F.lit(float(most)), F.exp(tilt * size / (size + F.lit(float(overhead)))))


def _exact_sum(value: Column) -> Column:
    """A sum that does not depend on the order of its rows."""
    return F.sum(value.cast(EXACT)).cast("double")


def solve_tilts(cells: DataFrame, sources: DataFrame, most: float = MOST_COPIES, overhead: float = OVERHEAD) -> DataFrame:
    """Newton's method on the dual: add ``tilt``, the multiplier of each source.

    ``cells`` holds ``key, size, n`` (documents of each size), ``sources``
    ``key, source_size, target``. Every iteration aggregates the cells once and
    keeps each multiplier between bounds that enclose its solution.
    """
    size, tilt, target = F.col("size"), F.col("tilt"), F.col("target")
    share, steepest = F.try_divide(target, F.col("source_size").cast("double")), 1.0 + overhead
    state = sources.withColumn("low", F.when(share < 1, F.log(share) * steepest).otherwise(0.0)).withColumn(
        "high", F.when(share > 1, F.lit(math.log(most) * steepest)).otherwise(0.0)
    ).withColumn("tilt", F.when(F.col("source_size") == 0, 0.0).when(share >= most, F.col("high")).otherwise(F.log(share)))
    for _ in range(MOST_STEPS):
        rate = _rate(tilt, size, most, overhead)
        words = F.col("n") * size * rate
        reached = cells.join(state.select("key", "tilt"), "key").groupBy("key").agg(
            _exact_sum(words).alias("got"),
            _exact_sum(F.when(rate < most, words * size / (size + F.lit(float(overhead)))).otherwise(0.0)).alias("slope"),
        )
        short = target - F.coalesce("got", F.lit(0.0))
        low, high = F.when(short > 0, tilt).otherwise(F.col("low")), F.when(short < 0, tilt).otherwise(F.col("high"))
        newton = tilt + F.when(F.col("slope") > 0, short / F.col("slope"))
        inside = newton.isNotNull() & (newton >= low) & (newton <= high)
        solved = (F.abs(short) <= target * PRECISION) | (F.col("source_size") == 0)
        state = stored(state.join(reached, "key", "left").select(
            "key", "source", "source_size", "target", low.alias("low"), high.alias("high"), solved.alias("solved"),
            F.when(solved, tilt).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
        ), "mixing/tilts")
        if state.where(~F.col("solved")).isEmpty():
            break
    return state.select("key", "source", "source_size", "target", "tilt")


def _last_extra(waiting: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source the last place in the queue that still gets an extra copy.

    ``waiting``: ``key, size, place``; ``wanted``: ``key, wanted`` words. The
    place is found digit by digit from sums per digit, never by sorting a source.
    """
    found = wanted.select("key", "wanted", F.lit(0).cast("bigint").alias("prefix"), F.lit(0).cast("bigint").alias("before"))
    for digit in reversed(range(DIGITS)):
        sums = (
            waiting.join(found, "key")
            .where(F.shiftright("place", DIGIT_BITS * (digit + 1)) == F.col("prefix"))
            .groupBy("key", "wanted", "before", F.shiftright("place", DIGIT_BITS * digit).alias("prefix"))
            .agg(F.sum("size").alias("words"))
        )
        upto = F.col("before") + F.sum("words").over(Window.partitionBy("key").orderBy("prefix"))
        found = (
            sums.withColumn("upto", upto)
            .where(F.col("upto") >= F.col("wanted"))
            .groupBy("key", "wanted")
            .agg(F.min(F.struct("prefix", (F.col("upto") - F.col("words")).alias("before"), "upto")).alias("cut"))
            .select("key", "wanted", "cut.*")
        )
    # The place where the target is crossed counts if that comes nearer to it.
    nearer = F.col("upto") - F.col("wanted") <= F.col("wanted") - F.col("before")
    return found.select("key", F.when(nearer, F.col("prefix")).otherwise(F.col("prefix") - 1).alias("last"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES,
                overhead: float = OVERHEAD) -> DataFrame:
    """How often each document goes into a mix that gives every source its target.

    ``docs`` has ``doc_id, source, text``; other columns are ignored. Returns one
    row per input row: ``doc_id, source, size`` (words), ``source_size, target,
    rate`` and ``copies`` (0 to ``most``). A null source is a source of its own;
    null and empty texts have size 0 and one copy. Rows with the same id and
    size in a source get the same copies. An empty table gives an empty result.
    The result depends on the rows alone, not on their order or partitions.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = stored(docs.select(
        "doc_id", "source", key.alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "mixing/sizes")
    cells = stored(rows.groupBy("key", "source", "size").agg(F.count(F.lit(1)).alias("n")), "mixing/cells")
    sizes = cells.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    sources = solve_tilts(cells.where("size > 0"), source_targets(sizes, weights, most), most, overhead)

    # Rounded, so that a rate that should be whole is.
    rated = rows.join(sources.drop("source"), "key").withColumn("rate", F.round(_rate(F.col("tilt"), F.col("size"), most, overhead), 9))
    whole = F.floor("rate")
    part = F.col("rate") - whole
    chance = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 11) / F.lit(2.0**53)
    end = 2 ** (DIGIT_BITS * DIGITS)
    # A place of a quarter of the range is where the hash equals the fraction.
    place = F.when(part > 0, F.least(F.floor(chance / part * F.lit(end / 4)), F.lit(end - 1)).cast("bigint"))
    placed = rated.withColumn("whole", whole).withColumn("place", place)
    taken = cells.join(sources.drop("source"), "key").groupBy("key", "target").agg(
        F.sum(F.col("n") * F.col("size") * F.floor(F.round(_rate(F.col("tilt"), F.col("size"), most, overhead), 9))).alias("taken"))
    last = _last_extra(placed.where("place is not null").select("key", "size", "place"),
                       taken.select("key", (F.col("target") - F.col("taken")).alias("wanted")))
    extra = F.col("place").isNotNull() & (F.col("last").isNull() | (F.col("place") <= F.col("last")))
    return placed.join(last, "key", "left").select(
        "doc_id", "source", "size", "source_size", "target", "rate", (F.col("whole") + extra.cast("bigint")).alias("copies"))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies say.

    ``mix`` is the result of ``mix_sources``, with distinct ids. Rows without an
    id are left out, since their copies cannot be told apart.
    """
    copies = mix.select("doc_id", F.col("copies").alias("__copies"))
    return docs.join(copies, "doc_id").withColumn("__copy", F.explode(F.expr("array_repeat(0, int(__copies))"))).select(docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every row of the ``documents`` table."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "rate", "copies")
