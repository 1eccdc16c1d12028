"""Documents whose sets of word shingles are nearly equal, by an exact join.

Two documents link when at least 75 % of their joint shingles are common. No
pair is missed:

1. Shards of documents exchange shingle hashes. Shingles that one document
   alone holds need no comparison, and documents with too many of them can
   have no partner. The rest are put in one global order, rarest first.
2. Equal sets are settled by digest; one document stands for each.
3. Of two linked sets, the first shingles (as many as may be missing, plus
   one) share at least one. Sets that share one there are compared: first each
   with the smallest document of the shingle, and with a few that have the same
   least shingle under some hash function, which joins most groups; then all pairs that still lie in different groups. Pairs that cannot
   reach the threshold, by what is left of both sets or by bits that tell how
   much they differ, are left out.
4. Sets to compare with one document form a prefix tree in the global order.
   A walk through it counts common shingles; sets share the counts of common
   beginnings, and a branch ends where what is left cannot reach the threshold.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camflow.llm.components import components
from camflow.llm.shards import (
    U64, from_planes, group_starts, joined, pack_sorted, planes, ranges_of, shard_of, sharded, table, unpack_sorted,
)
from camflow.llm.tables import read_table, shuffle_partitions, stored
from camflow.llm.text_arrays import flat_texts, mixed, running_hash, sliced, span_hashes, window_hashes, word_spans
from camflow.shipping import ship_package

SHINGLE_WORDS = 5
PERCENT = 75  # least share of common shingles
# Sets compared with one document in one task.
TREE_SETS = 1_000
# Shards exchange the upper 47 bits of a hash. Two shingles that agree there only
# count as shared by mistake, which costs a comparison and never a link.
UPPER = ~U64(2**17 - 1)
SEVERAL = U64(2**16)  # marks a shingle that several documents of the shard hold

SENT = pa.schema([("range", pa.int32()), ("shard", pa.int32()), ("hashes", pa.binary())])
SHARED = pa.schema([("shard", pa.int32()), ("hashes", pa.binary()), ("spread", pa.binary())])
SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("shingles", pa.list_(pa.int64())),
                  ("parity", pa.list_(pa.int64())), ("landmarks", pa.list_(pa.int64()))])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])

# 64-bit words of a set's parity bits.
PARITY_WORDS = 8
# Hash functions that give each set a landmark, and documents chosen for each landmark.
LANDMARKS, CHOSEN = 6, 3

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(texts: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of the distinct shingles of each text, sorted."""
    data, offsets = flat_texts(texts["text"])
    data = LOWER[data]
    starts, ends, text = word_spans(data, offsets)
    words = span_hashes(running_hash(data), starts, ends)
    hashes = window_hashes(words, size)
    inside = text[:len(hashes)] == text[size - 1:] if len(hashes) else np.zeros(0, bool)
    parts, owners = [hashes[inside]], [text[:len(hashes)][inside]]
    counts = np.bincount(text, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    # A text with fewer words is one shingle, told apart by its length.
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            total = np.full(len(short), n, np.uint64)
            for i in range(n):
                total = mixed(total ^ words[first[short] + i])
            parts.append(total)
            owners.append(short)
    hashes, owners = joined(parts, np.uint64), joined(owners, np.int64)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[:len(hashes)]
    return owners[new], hashes[new]


def parity_bits(owners: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """For each text, whether an odd number of its shingles falls on each bit.

    Shingles that two sets share cancel out, so at least as many shingles
    differ as bits do."""
    bits = np.zeros((texts, PARITY_WORDS), np.uint64)
    first = group_starts(owners)
    if len(first):
        word, flag = hashes % U64(PARITY_WORDS), U64(1) << (hashes >> U64(58))
        for i in range(PARITY_WORDS):
            bits[owners[first], i] = np.bitwise_xor.reduceat(np.where(word == i, flag, U64(0)), first)
    return bits.view(np.int64)


def least_shingles(owners: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """For each text, its least shingle under each hash function: mostly the same in similar sets."""
    least = np.zeros((texts, LANDMARKS), np.uint64)
    first = group_starts(owners)
    if len(first):
        for i in range(LANDMARKS):
            least[owners[first], i] = np.minimum.reduceat(mixed(hashes + U64(i + 1)), first)
    return least.view(np.int64)


def send_shingles(docs: pa.Table, size: int, ranges: int) -> pa.Table:
    """Distinct shingles of a shard, marked if several of its documents have them."""
    hashes = np.sort(joined([shingle_sets(part, size)[1] & UPPER for part in sliced(docs)], np.uint64))
    first = group_starts(hashes)
    hashes = hashes[first] | (np.diff(np.append(first, len(hashes))) > 1) * SEVERAL
    return table(SENT, [(i, shard_of(docs), pack_sorted(hashes[part])) for i, part in ranges_of(hashes, ranges)])


def shared_shingles(sent: pa.Table) -> pa.Table:
    """Tell every shard which of its shingles several documents hold, and how widely they are spread."""
    parts = unpack_sorted(sent, "hashes")
    every = np.sort(joined(parts, np.uint64))
    first = group_starts(every & UPPER)
    spread = np.add.reduceat(1 + (every & SEVERAL > 0), first) if len(first) else np.zeros(0, np.int64)
    shared, spread = (every[first] & UPPER)[spread > 1], np.minimum(spread[spread > 1], 2**31 - 1).astype(np.int32)
    rows = []
    for shard, part in zip(sent["shard"].to_pylist(), parts):
        part = part & UPPER
        at = np.minimum(np.searchsorted(shared, part), max(0, len(shared) - 1))
        found = shared[at] == part if len(shared) else np.zeros(len(part), bool)
        rows.append((shard, pack_sorted(part[found]), planes(spread[at[found]]) if len(shared) else b""))
    return table(SHARED, rows)


def ordered_sets(docs: pa.Table, shared: pa.Table, size: int) -> pa.Table:
    """Set sizes of all documents; for those that can have a partner, the shared shingles, rarest first."""
    known = joined(unpack_sorted(shared, "hashes") if len(shared) else [], np.uint64)
    spread = joined([from_planes(cell, np.int32) for cell in shared["spread"].combine_chunks()] if len(shared) else [], np.int32)
    order = np.argsort(known)
    known, spread = known[order], spread[order]
    rows = []
    for part in sliced(docs) if len(docs) else ():
        owners, hashes = shingle_sets(part, size)
        at = np.minimum(np.searchsorted(known, hashes & UPPER), max(0, len(known) - 1))
        found = known[at] == hashes & UPPER if len(known) else np.zeros(len(hashes), bool)
        sizes = np.bincount(owners, minlength=len(part))
        held, frequency, of = hashes[found].view(np.int64), spread[at[found]] if len(known) else spread, owners[found]
        order = np.lexsort((held, frequency, of))
        held, counts = held[order], np.bincount(of, minlength=len(part))
        ends = np.cumsum(counts)
        bits, least = parity_bits(owners, hashes, len(part)), least_shingles(owners, hashes, len(part))
        for i, (doc, n, m, end) in enumerate(zip(part["doc_id"].to_pylist(), sizes.tolist(), counts.tolist(), ends.tolist())):
            if m and 100 * m >= PERCENT * n and doc is not None:
                shingles = held[end - m:end]
                # A set with shingles of its own equals no other.
                own = b"" if m == n else doc.to_bytes(8, "big", signed=True)
                rows.append((doc, n, hashlib.blake2b(shingles.tobytes(), digest_size=16, key=own).digest(), shingles, bits[i], least[i]))
            else:
                rows.append((doc, n, None, None, None, None))
    return table(SETS, rows)


def linked_in_tree(document: pa.Table, others: pa.Table) -> pa.Table:
    """Links between one document and the sets of ``others``, by a walk through their prefix tree."""
    if not len(document) or not len(others):
        return table(LINKS, [])
    a, size = document["a"][0].as_py(), document["n_shingles"][0].as_py()
    members = set(document["shingles"][0].as_py())
    sets = sorted(zip(others["shingles"].to_pylist(), others["b"].to_pylist(), others["n_shingles"].to_pylist()))
    links, path, common = [], [], [0]
    for shingles, b, n in sets:
        # ``common[i]``: shingles of the document among the first i of the path.
        depth = 0
        for x, y in zip(path, shingles):
            if x != y:
                break
            depth += 1
        depth = min(depth, len(common) - 1)
        del common[depth + 1:]
        needed = -(-PERCENT * (size + n) // (100 + PERCENT))
        total, left = common[depth], len(shingles) - depth
        while left and total + left >= needed:
            total += shingles[depth] in members
            common.append(total)
            depth, left = depth + 1, left - 1
        path = shingles
        if not left and total >= needed:
            links.append((a, b))
    return table(LINKS, links)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) that link. A document with many partners is compared in several tasks."""
    tasks = pairs.groupBy("a").agg(F.ceil(F.count("*") / TREE_SETS).cast("int").alias("tasks"))
    documents = (
        tasks.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
        .join(sets.withColumnRenamed("doc_id", "a"), "a").select("a", "task", "n_shingles", "shingles")
        .toDF("a", "task", "n_shingles", "shingles")  # columns of its own, apart from those of ``others``
    )
    others = (
        pairs.join(tasks, "a").join(sets.withColumnRenamed("doc_id", "b"), "b")
        .select("a", F.pmod(F.xxhash64("b"), "tasks").cast("int").alias("task"), "b", "n_shingles", "shingles")
    )
    return documents.groupBy("a", "task").cogroup(others.groupBy("a", "task")).applyInArrow(
        lambda a, b: linked_in_tree(a, b), "a bigint, b bigint")


def can_link(n_a: str, room_a: str, n_b: str, room_b: str) -> Column:
    """Whether two sets can link if a shingle is their first common one.

    ``room`` counts a set's shared shingles from that one on: no more can be
    common. A linked pair passes at its first common shingle."""
    return F.least(room_a, room_b) * (100 + PERCENT) >= (F.col(n_a) + F.col(n_b)) * PERCENT


def landmark_pairs(sets: DataFrame) -> DataFrame:
    """Every document (``b``) with a few random ones of the same landmark (``a``), where their sizes allow a link.

    Several groups may hold the same landmark, so that one document would not do for all."""
    marked = sets.select("doc_id", "n_shingles", F.posexplode("landmarks").alias("function", "landmark"))
    chosen = marked.groupBy("function", "landmark").agg(
        F.array(*[F.min(F.struct(F.xxhash64("doc_id", "function", F.lit(i)), "doc_id", "n_shingles")) for i in range(CHOSEN)]).alias("chosen"),
        F.count("*").alias("documents")).where("documents > 1")
    return (
        marked.join(chosen, ["function", "landmark"])
        .select("doc_id", "n_shingles", F.explode("chosen").alias("other")).where("doc_id <> other.doc_id")
        .where(F.least("n_shingles", "other.n_shingles") * 100 >= F.greatest("n_shingles", "other.n_shingles") * PERCENT)
        .select(F.col("other.doc_id").alias("a"), F.col("doc_id").alias("b"))
    )


def parity_allows() -> Column:
    """Whether sets ``a`` and ``b`` can link, given that as many shingles differ as parity bits do."""
    both = F.col("n_shingles_a") + F.col("n_shingles_b")
    differ = sum((F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return (both - differ) * (100 + PERCENT) >= both * 2 * PERCENT


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents connected by links: ``doc_id, n_shingles, component_id``.

    ``docs`` has ``doc_id, text``. Words are runs without ASCII white space,
    A-Z lower-cased. A document's set has its distinct runs of ``size`` words;
    a shorter text is one run. Returns one row per input row;
    ``component_id`` is the smallest id reachable by links, itself included.
    Null and empty texts have no shingles and no links, and rows without an
    id have no links and a null component.
    """
    ship_package()
    ranges = shuffle_partitions(docs.sparkSession)
    texts = sharded(docs)
    shared = (
        texts.groupBy("shard").applyInArrow(lambda t: send_shingles(t, size, ranges), "range int, shard int, hashes binary")
        .groupBy("range").applyInArrow(shared_shingles, "shard int, hashes binary, spread binary")
    )
    every = stored(texts.groupBy("shard").cogroup(shared.groupBy("shard")).applyInArrow(
        lambda t, s: ordered_sets(t, s, size), "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>, parity array<bigint>, landmarks array<bigint>"), "shingle_sets")

    # Equal sets: the smallest id stands for all.
    candidates = every.where("digest is not null")
    first = candidates.groupBy("digest").agg(F.min("doc_id").alias("first"))
    equal = candidates.select("doc_id", "digest").join(first, "digest").where("doc_id <> first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    sets = candidates.join(first, (candidates["digest"] == first["digest"]) & (F.col("doc_id") == F.col("first")), "left_semi").select(
        "doc_id", "n_shingles", "shingles", "landmarks")

    # A partner shares at least PERCENT of the set, so one of these first shingles.
    prefix = F.size("shingles") - F.ceil(F.col("n_shingles") * PERCENT / 100).cast("int") + 1
    keys = sets.select("doc_id", "n_shingles", F.size("shingles").alias("size"), F.posexplode(
        F.slice("shingles", F.lit(1), prefix)).alias("at", "shingle")).withColumn("room", F.col("size") - F.col("at")).drop("size", "at")
    place = F.struct("doc_id", "n_shingles", "room")
    shared_keys = keys.groupBy("shingle").agg(F.min(place).alias("least"), F.max("doc_id").alias("most")).where("least.doc_id < most").drop("most")
    keys = stored(keys.join(shared_keys, "shingle"), "shingle_keys")
    to_least = keys.where("doc_id <> least.doc_id").where(can_link("n_shingles", "room", "least.n_shingles", "least.room")).select(
        F.col("least.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    first_pairs = to_least.unionAll(landmark_pairs(sets)).distinct()
    links = stored(verified(first_pairs, sets).unionAll(equal), "near_links")
    groups = components(links)

    # Pairs that the first comparison left in different groups.
    grouped = keys.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "shingle", "doc_id", "n_shingles", "room", F.coalesce("component_id", "doc_id").alias("component"))
    split = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_keys = grouped.join(split.select("shingle"), "shingle", "left_semi").join(candidates.select("doc_id", "parity"), "doc_id")
    one, other = (open_keys.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "n_shingles", "room", "component", "parity")]) for side in "ab")
    open_pairs = (
        one.join(other, "shingle").where("doc_id_a < doc_id_b and component_a <> component_b")
        .where(can_link("n_shingles_a", "room_a", "n_shingles_b", "room_b") & parity_allows())
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()
        .join(to_least, ["a", "b"], "left_anti")
    )
    more = stored(verified(open_pairs, sets), "near_links")
    if not more.isEmpty():
        groups = components(links.unionAll(more))
    return every.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group; rows without an id stay."""
    later = near_duplicate_groups(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
