"""Words of whole texts as flat arrays, for the Arrow-based operators.

A word is a run of characters other than the six ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return). All functions work on a slice of an Arrow
batch at a time: ``slices`` bounds the bytes of text held at once, so one very long text
costs the memory of that text only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Pattern of one word for Spark's and Python's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with at most ``max_bytes`` of text each, but at
    least one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(size)
    if start < len(sizes):
        yield batch.slice(start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(offsets, words): text i has words[offsets[i]:offsets[i + 1]]. NULL has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(full)])
    offsets = lists.offsets.to_numpy()
    return before[offsets - offsets[0]], flat.filter(pa.array(full))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers spread evenly (the finalizer of splitmix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word that depends on the word alone; each distinct word of the
    slice is hashed once."""
    coded = words.dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()),
                         dtype=np.uint64, count=len(coded.dictionary))
    return hashes[coded.indices.to_numpy()] if len(hashes) else np.zeros(0, np.uint64)


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per word) for each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def owners(offsets: np.ndarray) -> np.ndarray:
    """The index of its text for every word."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def runs(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of every run of ``width`` consecutive words inside one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = owners(offsets)
    start = np.flatnonzero(text[:n] == text[width - 1:])
    value = np.zeros(len(start), np.uint64)
    for k in range(width):
        value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + hashes[start + k])
    return start, value


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, hashes): the distinct ``width``-word shingles of every text, sorted.

    A-Z are lower-cased first. A text with fewer words is one shingle, its whole
    sequence; a text without words has none.
    """
    offsets, words = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words)
    start, value = runs(hashes, offsets, width)
    text = owners(offsets)[start]
    counts = np.diff(offsets)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.array([int(mixed(np.uint64([xxhash.xxh3_64_intdigest(
            hashes[offsets[i]:offsets[i + 1]].tobytes(), seed=width)]))[0]) for i in short], dtype=np.uint64)
        text, value = np.concatenate([text, short]), np.concatenate([value, whole])
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    sizes = np.bincount(text[new], minlength=len(offsets) - 1) if len(text) else np.zeros(len(offsets) - 1, int)
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), value[new]


def to_batch(columns: list, schema: T.StructType) -> pa.RecordBatch:
    """A batch of the Arrow types that Spark expects for ``schema``."""
    fields = to_arrow_schema(schema)
    arrays = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c).cast(f.type) if isinstance(c, np.ndarray)
              else pa.array(c, type=f.type) for c, f in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, schema=pa.schema([f.with_nullable(True) for f in fields]))
