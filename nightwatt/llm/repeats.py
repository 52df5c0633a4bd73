"""Removal of passages that repeat across documents, by sliding runs of sentence pieces.

Sentences are cut into pieces of up to ``PIECE`` words at places that the words around
them decide, so two copies of a passage are cut alike however the sentences around them
begin and end. From every piece on, and back from every piece, the shortest run of whole
pieces with ``min_words`` words is hashed. All runs are compared at once by hash; of each
repeated run the first occurrence stays (the smallest document id, then position), and a
piece that any other occurrence covers is removed.

A passage of ``min_words + 4 * PIECE - 3`` words or more always holds a whole run, also in
the middle of a sentence; up to ``2 * PIECE - 2`` of its words can stay at either end.

The repeated runs are stored as a table of their own before they are joined back, so
that Spark can split the partition of a passage that very many documents share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatt.llm.words import mixed, to_batch
from nightwatt.sources.scratch import ScratchTables

#: A sentence with its marks and the blanks that follow; the matches make up the text.
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+")


WORD = re.compile(r"\s*\S+\s*")
#: Most words of a piece.
PIECE = 8
#: Base of the running hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def split_pieces(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(borders, hashes): piece i of ``text`` has words borders[i] to borders[i + 1], and
    every word has a hash in which letter case makes no difference.

    In every ``PIECE`` consecutive words of a sentence, a piece begins at the word with
    the smallest hash.
    """
    words, ends = [], [0]
    for sentence in SENTENCE.findall(text):
        words += sentence.lower().split()
        ends.append(len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    borders = np.array(ends, np.int64)
    if len(words) > PIECE:
        start = np.arange(len(words) - PIECE + 1)
        least = start + np.lib.stride_tricks.sliding_window_view(hashes, PIECE).argmin(axis=1)
        inside = np.searchsorted(borders, start, "right") == np.searchsorted(borders, start + PIECE - 1, "right")
        borders = np.sort(np.concatenate([borders, np.setdiff1d(least[inside], borders)]))
    return borders, hashes


def piece_runs(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first piece, number of pieces, hash) of every run of ``text``. The hash depends on
    the words alone; a text with fewer than ``min_words`` words has no run."""
    borders, hashes = split_pieces(text)
    full = np.flatnonzero(np.diff(borders))
    ahead = np.searchsorted(borders, borders[full] + min_words)
    back = np.searchsorted(borders, borders[full + 1] - min_words, "right") - 1
    first = np.concatenate([full[ahead < len(borders)], back[back >= 0]])
    end = np.concatenate([ahead[ahead < len(borders)], full[back >= 0] + 1])
    first, end = np.divmod(np.unique(first * len(borders) + end), len(borders))
    powers = lambda base: np.cumprod(np.array([1] + [base] * len(hashes), np.uint64))
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE)[:-1], dtype=np.uint64)])
    value = mixed((upto[borders[end]] - upto[borders[first]]) * powers(INVERSE)[borders[first]])
    return first, end - first, value.view(np.int64)


def own_repeats(first: np.ndarray, size: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index, first piece, number of pieces) of the runs that an earlier run of the same
    text equals, without the pieces that they share with it."""
    _, at, which = np.unique(value, return_index=True, return_inverse=True)
    begin = np.maximum(first, (first + size)[at[which]])
    again = np.flatnonzero(at[which] != np.arange(len(value)))
    return again, begin[again], (first + size - begin)[again]


def without_pieces(text: str, removed: list[int]) -> str:
    """``text`` without the pieces at the given places."""
    borders = split_pieces(text)[0].tolist()
    gone, kept, piece = set(removed), [], 0
    for sentence in SENTENCE.findall(text):
        words = WORD.findall(sentence) or [sentence]
        begin, end = borders[piece], borders[piece] + len(sentence.split())
        while True:
            low, high = borders[piece] - begin, borders[piece + 1] - begin
            if piece not in gone:
                kept += words[low:max(high, 1)]
            piece += 1
            if borders[piece] == end:
                break
    return "".join(kept)


def remove_repeats(docs: DataFrame, scratch: ScratchTables, min_words: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` without the repeated passages.

    The text column holds what is left; ``removed`` lists the places of the removed
    pieces (from 0) and is empty for an untouched document. All other columns stay.
    NULL and empty texts, and texts shorter than ``min_words`` words, are left as they
    are. Rows that repeat an id are taken for the same document. An empty table gives an
    empty result.
    """
    id_type = docs.schema[id_col].dataType
    # runs that repeat inside their document have no hash: they go whatever other documents hold
    run_schema = T.StructType([T.StructField("id", id_type), T.StructField("first", T.IntegerType()),
                               T.StructField("size", T.IntegerType()), T.StructField("hash", T.LongType())])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(held: list[tuple]) -> pa.RecordBatch:
            ids, first, size, value, own = (np.concatenate(c) for c in zip(*held))
            return to_batch([batch.column("id").take(pa.array(ids)), first, size, pa.array(value, mask=own)], run_schema)

        for batch in batches:
            held, n = [], 0
            for i, text in enumerate(batch.column("text")):
                first, size, value = piece_runs(text.as_py() or "", min_words)
                again, begin, rest = own_repeats(first, size, value)
                first[again], size[again] = begin, rest
                held.append((np.full(len(first), i), first, size, value, np.isin(np.arange(len(first)), again)))
                n += len(first)
                if n > 200_000:
                    yield table(held)
                    held, n = [], 0
            if held:
                yield table(held)

    found = scratch.keep(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(runs, run_schema))
    repeated = scratch.keep(found.where("hash IS NOT NULL").groupBy("hash").agg(F.min("id").alias("kept"), F.max("id").alias("last"))
                            .where("kept != last").select("hash", "kept"))
    others = found.join(repeated, "hash").where(F.col("id") != F.col("kept")).select("id", "first", "size")
    covered = (others.unionByName(found.where("hash IS NULL AND size > 0").select("id", "first", "size"))
               .select("id", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("size") - 1)).alias("piece"))
               .groupBy("id").agg(F.sort_array(F.collect_set("piece")).alias("removed")))
    covered = scratch.keep(covered.withColumnRenamed("id", "_id"))

    names = [c for c in docs.columns if c != "removed"]
    out_schema = T.StructType([*[docs.schema[c] for c in names], T.StructField("removed", T.ArrayType(T.IntegerType()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_pieces(t.as_py(), r.as_py()) if len(r.as_py()) else t.as_py()
                     for t, r in zip(batch.column(text_col), batch.column("removed"))]
            yield to_batch([texts if c == text_col else batch.column(c) for c in out_schema.names], out_schema)

    joined = docs.select(*names).join(covered, F.col(id_col) == F.col("_id"), "left").drop("_id")
    return joined.withColumn("removed", F.coalesce("removed", F.array().cast("array<int>"))).mapInArrow(cut, out_schema)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of the corpus without the passages that an earlier one has."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, ScratchTables(spark, "repeats")).select(
        "doc_id", F.size("removed").alias("n_removed"), "removed", "text")
