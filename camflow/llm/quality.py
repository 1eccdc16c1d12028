"""Quality of documents, scored by a small convolutional network over bytes.

The network reads a text as bytes, each as a few channels (letter case, digit,
punctuation, and whether its word repeats the word before). Learned filters
run over all windows of a text; their responses are averaged within
overlapping chunks of 256 bytes, and the strongest chunk of each filter counts.
So a stretch of junk shows wherever it stands in a long document. One
logistic unit turns the filters' maxima into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camflow.llm.tables import read_table
from camflow.llm.text_arrays import flat_texts, running_hash, sliced, span_hashes, word_spans
from camflow.shipping import ship_package

WINDOW, STEP = 8, 4  # bytes read by a filter, and between its positions
HALF = 32  # positions in half a chunk
FILTERS = 16
SAMPLE_PER_CLASS = 800  # labelled documents to train on
PART_BYTES = 500_000  # text whose filter inputs are held at a time
EPOCHS, BATCH, RATE = 12, 50, 0.03
KEEP_SCORE = 0.3


def byte_channels() -> np.ndarray:
    """Channels of every symbol: a byte, the same byte inside a repeated word (+256), or padding (512)."""
    table = np.zeros((513, 8), np.float32)
    for byte in range(256):
        letter = chr(byte)
        kinds = (letter.isascii() and letter.isupper(), letter.isascii() and letter.islower(), byte >= 128, letter.isascii() and letter.isdigit(),
                 byte in b" \t\n\r", byte in b".,;:?'\"-()", 32 < byte < 127 and not letter.isalnum() and byte not in b".,;:?'\"-()")
        table[byte, :7] = table[byte + 256, :7] = kinds
        table[byte + 256, 7] = 1
    return table


CHANNELS = byte_channels()


@dataclass
class Windows:
    """Filter inputs of many texts, which of them read text rather than padding,
    and each text's first half chunk."""

    inputs: np.ndarray
    real: np.ndarray
    first: np.ndarray


def windows(column: pa.Array) -> Windows:
    data, offsets = flat_texts(column)
    symbols = data.astype(np.int64)
    starts, ends, text = word_spans(data, offsets)
    words = span_hashes(running_hash(data), starts, ends)
    again = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1])) + 1
    marks = np.zeros(len(data) + 1, np.int64)
    marks[starts[again]] = 256
    marks[ends[again]] -= 256
    symbols += np.cumsum(marks)[:-1]
    # Texts stand apart in whole half chunks, with padding after each.
    lengths = np.diff(offsets)
    halves = (lengths + WINDOW) // (HALF * STEP) + 1
    first = np.cumsum(halves) - halves
    padded = np.full(int(halves.sum()) * HALF * STEP + WINDOW, 512, np.int64)
    padded[np.arange(len(data)) + np.repeat(first * HALF * STEP - offsets[:-1], lengths)] = symbols
    coded = CHANNELS[padded]
    rows = np.lib.stride_tricks.as_strided(
        coded, (len(padded) // STEP - WINDOW // STEP, WINDOW * 8), (coded.strides[0] * STEP, coded.strides[1]))
    real = padded[:len(rows) * STEP:STEP] < 512
    return Windows(rows, real, first)


def chunk_means(responses: np.ndarray, w: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Mean response of every filter in every chunk, and the chunks' sizes.

    A chunk is a half with the next one of the same text, so chunks overlap."""
    halves = responses.reshape(-1, HALF, responses.shape[1]).sum(1)
    sizes = w.real.reshape(-1, HALF).sum(1).astype(np.float32)
    joined = np.ones(len(halves), bool)
    joined[np.append(w.first[1:], len(halves)) - 1] = False
    sums = halves + np.where(joined[:, None], np.roll(halves, -1, 0), 0)
    counts = np.maximum(sizes + np.where(joined, np.roll(sizes, -1), 0), HALF / 2)
    return sums / counts[:, None], counts


def strongest_chunks(means: np.ndarray, w: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The greatest mean of every text and filter, and the first chunk that has it."""
    top = np.maximum.reduceat(means, w.first)
    text = np.repeat(np.arange(len(w.first)), np.diff(np.append(w.first, len(means))))
    where = np.full(top.shape, len(means))
    chunk, column = np.nonzero(means == top[text])
    np.minimum.at(where, (text[chunk], column), chunk)
    return top, where


@dataclass
class QualityNet:
    filters: np.ndarray  # WINDOW * 8 inputs by FILTERS
    offsets: np.ndarray
    weights: np.ndarray
    bias: float

    def respond(self, w: Windows) -> np.ndarray:
        return np.maximum(w.inputs @ self.filters + self.offsets, 0) * w.real[:, None]

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        w = windows(column)
        top = np.maximum.reduceat(chunk_means(self.respond(w), w)[0], w.first)
        return 1 / (1 + np.exp(-np.clip(top @ self.weights + self.bias, -30, 30).astype(np.float64)))


def train(texts: list[str], good: np.ndarray, importance: np.ndarray, seed: int = 7) -> QualityNet:
    """Fit the network by gradient descent on the weighted log loss."""
    rng = np.random.default_rng(seed)
    net = QualityNet(rng.normal(0, 0.3, (WINDOW * 8, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                     rng.normal(0, 0.1, FILTERS).astype(np.float32), 0.0)
    if not len(texts):
        return net
    params = [net.filters, net.offsets, net.weights, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for rows in np.array_split(order, max(1, len(order) // BATCH)):
            gradients = [1e-4 * net.filters, np.zeros_like(net.offsets), 1e-4 * net.weights, np.zeros(1, np.float32)]
            batch = pa.RecordBatch.from_arrays(
                [pa.array([texts[i] for i in rows], pa.string()), pa.array(good[rows]), pa.array(importance[rows] / importance[rows].sum())],
                ["text", "good", "importance"])
            for part in sliced(batch, most=PART_BYTES):
                w = windows(part["text"])
                responses = net.respond(w)
                means, counts = chunk_means(responses, w)
                top, where = strongest_chunks(means, w)
                error = 1 / (1 + np.exp(-np.clip(top @ net.weights + params[3][0], -30, 30))) - part["good"].to_numpy()
                error = (error * part["importance"].to_numpy()).astype(np.float32)
                # The gradient flows to the strongest chunk of each text and filter, into both its halves.
                to_top = error[:, None] * net.weights
                chunk_size = counts[where]
                halves = np.zeros((len(counts) + 1, FILTERS), np.float32)
                columns = np.broadcast_to(np.arange(FILTERS), where.shape)
                np.add.at(halves, (where, columns), to_top / chunk_size)
                ends = np.append(w.first[1:], len(counts))[:, None]
                inside = where + 1 < ends
                np.add.at(halves, (np.where(inside, where + 1, len(counts)), columns), to_top / chunk_size)
                at_position = np.repeat(halves[:-1], HALF, 0) * (responses > 0)
                for total, more in zip(gradients, (w.inputs.T @ at_position, at_position.sum(0), top.T @ error, error.sum(keepdims=True))):
                    total += more
            step += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for p, g, (m, v) in zip(params, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.bias = float(params[3][0])
    return net


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of the id; never trained on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityNet:
    """Train on a bounded sample of the labelled documents that are not held out.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad; others are ignored).
    Each class counts by its share of all labels, whatever its share of the
    sample. Without labels the scores mean nothing but stay defined.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    sizes = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    picked = None
    for quality in sizes:
        some = known.where(F.col("quality") == quality).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        picked = some if picked is None else picked.unionAll(some)
    if picked is None:
        return train([], np.zeros(0), np.zeros(0))
    sample = (
        docs.join(F.broadcast(picked), "doc_id").select("doc_id", "quality", F.coalesce("text", F.lit("")).alias("text"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(4 * SAMPLE_PER_CLASS)
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row["doc_id"], row["quality"], row["text"]) for batch in batches for row in batch.to_pylist())
        good = np.array([quality for _, quality, _ in rows], np.float32)
        share = {q: n / max(1, int((good == q).sum())) for q, n in sizes.items()}
        net = train([text for _, _, text in rows], good, np.array([share[int(q)] for q in good], np.float32))
        yield pa.RecordBatch.from_pylist([{"filters": net.filters.tobytes(), "offsets": net.offsets.tobytes(),
                                           "weights": net.weights.tobytes(), "bias": net.bias}])

    # One task holds the sample and trains; only the weights come to the driver.
    ship_package()
    fitted = sample.mapInArrow(fit, "filters binary, offsets binary, weights binary, bias double").collect()
    if not fitted:
        return train([], np.zeros(0), np.zeros(0))
    filters, offsets, weights = (np.frombuffer(bytes(fitted[0][c]), np.float32).copy() for c in ("filters", "offsets", "weights"))
    return QualityNet(filters.reshape(-1, FILTERS), offsets, weights, fitted[0]["bias"])


def score_quality(docs: DataFrame, net: QualityNet) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row, from its whole text; null texts count as empty."""
    ship_package()
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, most=PART_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(net.score(part["text"]), pa.float64())], [*part.schema.names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
