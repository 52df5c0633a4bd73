"""Packing tokenized documents into training sequences by patterns of lengths.

Documents are tokenized in full, ended with an end token and cut only where they exceed
a sequence. What remains is to fill sequences with whole pieces. How pieces fit together
depends on their lengths alone, so the packing is planned on the histogram of lengths (one count per
possible length, however large the corpus): patterns of two or three lengths
that fill a sequence exactly are enumerated, a non-negative least-squares fit says how
often to repeat each, the rounded repeats are taken as far as pieces are left, and the
rest is packed best fit first, longest pieces first. Then every piece finds its place by
its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatt.llm.words import per_text, slices, split_words, to_batch
from nightwatt.sources.scratch import ScratchTables

#: Pieces of one length that are numbered in one group; more are split into more groups.
RANK_GROUP = 50_000


# tokens --------------------------------------------------------------------------------------
class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    The tokenizer must ignore case (A-Z), drop blanks, and never join words across blanks
    or a letter with a following full stop or comma; then a text's ids are those of its
    words in turn. The ids of the first ``remembered`` distinct words are kept for later
    texts; others are encoded again in each slice that has them.
    """

    def __init__(self, tokenizer, remembered: int = 200_000):
        self.tokenizer, self.remembered = tokenizer, remembered
        self.known: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self.known]
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        fresh = {w: array("I", e.ids).tobytes() for w, e in zip(new, encoded)}
        found = [self.known.get(w) or fresh.get(w, b"") for w in words]
        if len(self.known) < self.remembered:
            self.known.update(fresh)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): text i has ids[offsets[i]:offsets[i + 1]]."""
        apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"(\pL)([.,])", r"\1 \2")
        offsets, words = split_words(apart)
        # a control token is only one in its exact case
        lower = pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(words))
        coded = lower.dictionary_encode()
        encoded = self._ids(coded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        flat = np.frombuffer(b"".join(encoded), np.uint32)
        index = coded.indices.to_numpy()
        sizes = lengths[index]
        shift = (np.cumsum(lengths) - lengths)[index] - (np.cumsum(sizes) - sizes)
        ids = flat[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]
        return np.concatenate([[0], np.cumsum(per_text(sizes, offsets))]), ids


@lru_cache(maxsize=1)
def word_encoder(spec: str) -> WordEncoder:
    """The encoder of a tokenizer's JSON, kept for the later tasks of a Python worker."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(Tokenizer.from_str(spec))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 text_col: str = "text") -> DataFrame:
    """Each document's token ids, followed by ``end_id``, in pieces of at most ``capacity``.

    The columns of ``docs`` except the text, and ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit). A
    document is cut only if it is longer than ``capacity``. A NULL or empty text is one
    piece that holds the end token. Columns of ``docs`` with one of the new names are
    replaced. The tokenizer is read by the driver and sent to the tasks.
    """
    from tokenizers import Tokenizer

    spec = docs.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer_file).to_str())
    added = T.StructType().add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    carried = [c for c in docs.columns if c != text_col and c not in added.names]
    docs = docs.select(docs[text_col].alias("_text"), *[docs[c] for c in carried])
    schema = T.StructType([f for f in docs.schema if f.name != "_text"] + added.fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec.value)
        for batch in batches:
            for part in slices(batch, "_text"):
                offsets, ids = encoder.encode(part.column("_text"))
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                sizes = np.diff(offsets) + 1
                ends = np.cumsum(sizes)
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[owner] - start, capacity)
                at = (ends - sizes)[owner] + start
                held = pa.array([ids[a:a + n].tobytes() for a, n in zip(at, length)], pa.binary())
                rows = part.take(pa.array(owner))
                yield to_batch([*[rows.column(c) for c in carried], piece, start, length, held], schema)

    return docs.mapInArrow(encode, schema)


# the plan ------------------------------------------------------------------------------------
def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """All triples of present lengths, longest first, that fill a sequence exactly; 0
    stands for no third piece."""
    capacity = len(histogram) - 1
    present = histogram > 0
    present[0] = True
    found = []
    for a in np.flatnonzero(present[:capacity])[::-1]:
        b = np.arange((capacity - a + 1) // 2, min(a, capacity - a) + 1)
        c = capacity - a - b
        b, c = b[present[b] & present[c]], c[present[b] & present[c]]
        found.append(np.stack([np.full(len(b), a), b, c], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Non-negative repeats x that bring the pieces used closest to the histogram (least
    squares), by multiplicative updates, which keep x >= 0 and never raise the error."""
    want = histogram.astype(float)
    want[0] = 0.0
    target = want[patterns].sum(axis=1)
    x = target / (3.0 * max(1, len(patterns)) ** 0.5)
    for _ in range(rounds):
        used = np.zeros(len(want))
        for k in range(3):
            used += np.bincount(patterns[:, k], x, len(want))
        used[0] = 0.0
        x *= target / np.maximum(used[patterns].sum(axis=1), 1e-12)
    return x


def best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) that hold all pieces: longest first, each into the fullest open
    sequences with room for it. Sequences filled alike move together, so the work depends
    on the lengths that occur, not on the number of pieces."""
    capacity = len(histogram) - 1
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(room: int, filled: tuple[int, ...], count: int) -> None:
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append((filled, count))

    for length in np.flatnonzero(histogram[1:])[::-1] + 1:
        length, left = int(length), int(histogram[length])
        while left:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                filled, count = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[k]
                each = min(room // length, left)
                repeats = min(count, left // each)
                if count > repeats:
                    put(room, filled, count - repeats)
            else:
                room, filled = capacity, ()
                each = min(capacity // length, left)
                repeats = left // each
            put(room - each * length, filled + (length,) * each, repeats)
            left -= each * repeats
    return [group for groups in open_.values() for group in groups]


def plan_patterns(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of sequences that together hold exactly the pieces counted in
    ``histogram`` (index = length; its last index is the capacity)."""
    left = histogram.copy()
    capacity = len(histogram) - 1
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = exact_patterns(left)
    repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        lengths = tuple(int(n) for n in patterns[i] if n)
        count = min([int(repeats[i]), *[int(left[n]) // lengths.count(n) for n in lengths]])
        if count:
            plan.append((lengths, count))
            for n in lengths:
                left[n] -= count
    return plan + best_fit(left)


def places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> tuple[np.ndarray, ...]:
    """Sorted keys (length, first rank) with the sequence and offset of that rank; ranks
    that follow it go to the sequences that follow, at the same offset."""
    rows, sequence, taken = [], 0, np.zeros(capacity + 1, np.int64)
    for lengths, count in plan:
        offset = 0
        for n in lengths:
            rows.append((n, taken[n], sequence, offset))
            taken[n] += count
            offset += n
        sequence += count
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return (table[:, 0] << 48) + table[:, 1], table[:, 2], table[:, 3]


def pack_pieces(pieces: DataFrame, key: list[str], scratch: ScratchTables, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies.

    ``length`` must be between 1 and ``capacity``. Pieces of a sequence lie gapless from
    offset 0. ``key`` names the columns that tell pieces apart; pieces equal in them must
    be equal in all columns. All pieces are placed; an empty table gives an empty result.

    The driver sees the number of pieces per length and rank group only. Pieces of a
    very common length are numbered in groups of about ``RANK_GROUP``.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = scratch.keep(pieces.select(*names))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    groups = (1 + histogram // RANK_GROUP).tolist()
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*key), F.element_at(F.lit(groups), F.col("length").cast("int") + 1)))
    before: dict[int, np.ndarray] = {}
    counts = {(r[0], r[1]): r[2] for r in grouped.groupBy("length", "_group").count().collect()}
    for length in np.flatnonzero(histogram).tolist():
        sizes = [counts.get((length, g), 0) for g in range(groups[length])]
        before[length] = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    starts = np.concatenate([before.get(n, np.zeros(0, np.int64)) for n in range(capacity + 1)])
    first = np.cumsum([0] + [len(before.get(n, ())) for n in range(capacity + 1)])
    keys, sequences, offsets = places(plan_patterns(histogram), capacity)

    ranked = grouped.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*key)) - 1)
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, group, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                                   for c in ("length", "_group", "_rank"))
            rank = rank + starts[first[length] + group]
            wanted = (length << 48) + rank
            at = np.searchsorted(keys, wanted, side="right") - 1
            yield to_batch([*[batch.column(c) for c in names], sequences[at] + wanted - keys[at], offsets[at]], schema)

    return ranked.mapInArrow(place, schema)


def pack_with_ids(pieces: DataFrame, key: list[str], scratch: ScratchTables, capacity: int = 2048) -> DataFrame:
    """As ``pack_pieces``, for pieces that carry their token ids or other wide columns.

    Only the key and the length of a piece are ranked; its place is joined back by a row
    number, so the ids of a common length never gather in one task.
    """
    kept = scratch.keep(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()))
    placed = pack_pieces(kept.select(*dict.fromkeys([*key, "length", "_row"])), [*key, "_row"], scratch, capacity)
    return kept.join(placed.select("_row", "sequence_id", "offset"), "_row").drop("_row")


def packed_corpus(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a
    checksum of its ids. The tokenizer defaults to the word BPE in ``TOKENIZER_DIR``."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    pieces = token_pieces(docs, tokenizer_file).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces, ["doc_id", "piece"], ScratchTables(spark, "packing"))
