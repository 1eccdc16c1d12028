"""Encoding of text into the pieces of a SentencePiece vocabulary, and back.

Every distinct marked word (a word with its leading space) is segmented once
per batch by Viterbi search for the highest sum of piece scores. The distinct
words are sorted, which is a depth-first walk of their prefix tree: a word
keeps the forward scores of the letters it shares with the one before it.

This is the search of unigram vocabularies, whose scores are log
probabilities. A vocabulary trained by merging pairs stores the ranks of its
merges instead; by Zipf's law a rank gives a probability, and the search then
runs over those. Its ids can differ from those of pair merging; decoding
returns the text either way. Characters outside the vocabulary become byte
pieces, so every text comes back exactly.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camflow.llm.tables import read_table
from camflow.llm.text_arrays import flat_texts, list_array, running_hash, sliced, span_hashes
from camflow.shipping import ship_package

MARK = "▁"  # stands for a space in pieces
LITERAL_MARK = "\ud800"  # the mark's own character in a text; no text can hold this value
# Segmented words kept per worker; then the memory starts afresh.
MAX_KEPT_WORDS = 1_000_000


class Vocabulary:
    """Pieces with their scores, and byte pieces for everything else."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = [0] * 256
        plain = {}
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
            # Pieces with a space inside join words; runs of spaces are spelled out instead.
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) and MARK not in piece[1:]:
                plain[piece] = (model.get_score(i), i)
        if all(score <= 0 and score == int(score) for score, _ in plain.values()):
            plain = {piece: (-math.log((2 - score) * math.log(size)), i) for piece, (score, i) in plain.items()}
        # Ends of pieces that are no pieces themselves: the search goes on to longer ones only from these.
        self.pieces = {piece[i:]: None for piece in plain for i in range(len(piece))} | plain
        # An unknown character costs more than any piece.
        self.unknown_score = min(score for score, _ in plain.values()) - 10
        self.bytes_of = [b""] * size
        for piece, (_, i) in plain.items():
            self.bytes_of[i] = piece.replace(MARK, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([byte])
        # The same bytes in one row, for decoding many ids at once.
        self.joined = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.lengths = np.array([len(b) for b in self.bytes_of], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def segment_sorted(self, words: list[str]) -> Iterator[list[int]]:
        """Piece ids of each word; ``words`` are sorted, neighbours share their prefixes' scores."""
        pieces, unknown = self.pieces, self.unknown_score
        # best[j]: score of the best segmentation of the first j letters; step[j]: its last piece's start and id.
        best, step, last = [0.0], [(0, -1)], ""
        for word in words:
            shared = len(os.path.commonprefix((word, last)))
            del best[shared + 1:], step[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top, where = best[end - 1] + unknown, (end - 1, -1)
                for start in range(end - 1, -1, -1):
                    found = pieces.get(word[start:end], 0)
                    if found:
                        if best[start] + found[0] >= top:
                            top, where = best[start] + found[0], (start, found[1])
                    elif found == 0:
                        break
                best.append(top)
                step.append(where)
            last = word
            ids, end = [], len(word)
            while end:
                start, piece = step[end]
                if piece >= 0:
                    ids.append(piece)
                else:
                    letter = MARK if word[start] == LITERAL_MARK else word[start]
                    ids += [self.byte_ids[b] for b in reversed(letter.encode("utf-8", "surrogateescape"))]
                end = start
            yield ids[::-1]


def marked_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that segment on their own: a word with the space before it, or one control byte."""
    control = data < 0x20
    begins = control | (data == 0x20)
    begins[1:] |= control[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data))


class Encoder:
    """Encodes batches; segmented words are kept for later batches of the worker."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.known = vocabulary, {}

    def encode(self, column: pa.Array) -> pa.ListArray:
        data, offsets = flat_texts(column)
        # Every non-empty text gets the leading space that its first word is marked with.
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.append(0, np.cumsum(filled))
        starts, ends = marked_spans(data, offsets)
        hashes, first, which = np.unique(span_hashes(running_hash(data), starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > MAX_KEPT_WORDS:
            self.known.clear()
        known, text, keys = self.known, data.tobytes(), hashes.tolist()
        spans = zip(keys, starts[first].tolist(), ends[first].tolist())
        new = sorted((text[a:b].decode("utf-8", "surrogateescape").replace(MARK, LITERAL_MARK).replace(" ", MARK), key)
                     for key, a, b in spans if key not in known)
        known.update(zip((key for _, key in new), self.vocabulary.segment_sorted([word for word, _ in new])))
        segmented = [known[key] for key in keys]
        lengths = np.fromiter(map(len, segmented), np.int64, len(segmented))
        pieces = np.fromiter((i for ids in segmented for i in ids), np.int32, int(lengths.sum()))
        per_word = lengths[which]
        ends_out = np.append(0, np.cumsum(per_word))
        first_piece = np.cumsum(lengths) - lengths
        ids = pieces[np.repeat(first_piece[which] - ends_out[:-1], per_word) + np.arange(ends_out[-1])]
        return list_array(ids, ends_out[np.searchsorted(starts, offsets)])


def decoded(vocabulary: Vocabulary, column: pa.ListArray) -> pa.Array:
    """Texts of piece id lists (null: empty)."""
    ids = column.flatten().to_numpy(zero_copy_only=False)
    counts = pc.fill_null(column.value_lengths(), 0).to_numpy(zero_copy_only=False)
    lengths = vocabulary.lengths[ids]
    ends = np.append(0, np.cumsum(lengths))
    data = vocabulary.joined[np.repeat(vocabulary.starts[ids] - ends[:-1], lengths) + np.arange(ends[-1])]
    # Every text begins with the space that marks its first word.
    offsets = ends[np.append(0, np.cumsum(counts))]
    filled = np.diff(offsets) > 0
    data = np.delete(data, offsets[:-1][filled])
    offsets = offsets - np.append(0, np.cumsum(filled))
    texts = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
    try:
        return texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:  # ids that did not come from a text
        return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


_encoders: dict[str, Encoder] = {}


def _encoder(file_name: str) -> Encoder:
    if file_name not in _encoders:
        _encoders[file_name] = Encoder(Vocabulary(SparkFiles.get(file_name)))
    return _encoders[file_name]


def _ship_model(spark: SparkSession, model_file: str) -> str:
    """Send the vocabulary file to every executor; returns its name there."""
    spark.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``n_tokens`` to every row.

    Null and empty texts have no tokens. Columns of those names are replaced.
    """
    ship_package()
    name = _ship_model(docs.sparkSession, model_file)
    docs = docs.drop("token_ids", "n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, text_col):
                ids = _encoder(name).encode(part[text_col])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, ids, ids.value_lengths().cast(pa.int64())], [*part.schema.names, "token_ids", "n_tokens"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, token_ids array<int>, n_tokens bigint")


def decode_tokens(encoded: DataFrame, model_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of every row's piece ids (null ids: empty)."""
    ship_package()
    name = _ship_model(encoded.sparkSession, model_file)
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                texts = decoded(_encoder(name).vocabulary, part[ids_col])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded string")


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every whole text of ``documents``: ``doc_id, token_ids, n_tokens, restored``.

    The ids are decoded again; ``restored`` tells whether they gave back the text exactly.
    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), model_file)
    return decode_tokens(encoded, model_file).select(
        "doc_id", "token_ids", "n_tokens", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
