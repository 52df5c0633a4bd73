"""Line-first cleaning of documents.

Junk in scraped text comes in lines: menus, legal footers, shouting, symbol noise, the
same words over and over. Each line is judged on its own; failing lines are removed, and
a document that loses more than ``max_lost`` percent of its words is rejected. Documents that
are bad as a whole (very short, or mostly repeating itself) fail the base rules.

Every text is read in full in one narrow pass; nothing is shuffled and no state grows
with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nightwatt.llm.words import mixed, owners, per_text, runs, slices, split_words, to_batch

BLANKS = " \t\n\x0b\x0c\r"
#: Characters that menus put between their entries.
SEPARATORS = {"|", "||", ">", ">>", "»", "•", "·", "/", "-", "–"}
SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "accept all cookies", "uses cookies", "use cookies", "cookie policy",
    "privacy policy", "terms of use", "terms of service", "enable javascript", "lorem ipsum", "click here",
    "sign up for", "subscribe to our", "skip to content")

#: The mark that opens a list entry, a quote or a heading.
OPENING = re.compile(r"\s*(?:[-–*+•·>]|#{1,6})\s+(?=\S)")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_fault(line: str) -> str | None:
    """The first rule that ``line`` breaks, or None for a line worth keeping.

    Phrases of page furniture count by their share of the words, so a paragraph may
    mention one. The mark that opens a list entry or heading is not counted.
    """
    line = OPENING.sub("", line, count=1) if OPENING.match(line) else line
    words = line.split()
    n = len(words)
    lower = line.lower()
    if any(phrase in lower for phrase in BOILERPLATE) and 5 * sum(
            lower.count(phrase) * len(phrase.split()) for phrase in BOILERPLATE) >= n:
        return "boilerplate"
    if sum(map(SEPARATORS.__contains__, words)) * 5 >= n:
        return "navigation"
    if sum(map(line.count, SYMBOLS)) * 2 >= n:
        return "symbols"
    if (line.count("!!") + line.count("??")) * 3 >= n or (n >= 6 and line.isupper()):
        return "shouting"
    if n >= 12 and sum(map(eq, words, words[1:])) * 3 >= n:
        return "repetition"
    if not any(c.isalpha() for c in line):
        return "no letters"
    return None


def clean_lines(text: str) -> tuple[str, int, int]:
    """(text without failing lines, words removed, lines equal to an earlier line).

    A line that repeats an earlier one of the same text is removed too. Lines without a
    word are layout and stay.
    """
    kept, seen, lost, repeated = [], set(), 0, 0
    for line in text.split("\n"):
        if not line.strip(BLANKS):
            kept.append(line)
            continue
        again = line in seen
        seen.add(line)
        repeated += again
        if again or line_fault(line):
            lost += len(line.encode().split())
        else:
            kept.append(line)
    return "\n".join(kept), lost, repeated


def repeat_words(offsets: np.ndarray, words: pa.Array, width: int = 8) -> np.ndarray:
    """Per text, the words that lie in a ``width``-word window found twice or more."""
    if not len(words):
        return np.zeros(len(offsets) - 1, np.int64)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    start, value = runs(mixed(codes + np.uint64(1)), offsets, width)
    value = mixed(value ^ mixed(owners(offsets)[start] + np.uint64(1)))
    _, first, counts = np.unique(value, return_inverse=True, return_counts=True)
    twice = start[counts[first] > 1]
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + width, -1)
    return per_text(np.cumsum(edge)[:-1] > 0, offsets)


def measure(texts: pa.Array) -> dict[str, np.ndarray | list]:
    """The counts of ``COUNTS`` for every text, its cleaned text and its words removed."""
    texts = pc.fill_null(texts, "")
    offsets, words = split_words(texts)
    cleaned = [clean_lines(t) for t in texts.to_pylist()]
    return {
        "n_words": np.diff(offsets),
        "word_chars": per_text(pc.utf8_length(words).to_numpy(zero_copy_only=False), offsets),
        "n_symbols": pc.count_substring_regex(texts, f"[{SYMBOLS}]").to_numpy(zero_copy_only=False),
        "n_dup_lines": np.array([c[2] for c in cleaned], np.int64),
        "n_repeat_words": repeat_words(offsets, words),
        "clean_text": [c[0] for c in cleaned],
        "lost_words": np.array([c[1] for c in cleaned], np.int64),
    }


def judge_documents(docs: DataFrame, text_col: str = "text", max_lost: int = 30,
                    min_words: int = 20, max_repeat: int = 30) -> DataFrame:
    """``docs`` with counts, the cleaned text and a verdict per document.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``lost_words``, ``clean_text``, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeat`` percent of them in repeated windows)
    and ``kept`` (not ``base_failed``, and at most ``max_lost`` percent of the words lost
    with their lines). Columns of ``docs`` with one of these names are replaced. A NULL text counts
    as empty and is rejected; repeated rows are judged alike; an empty table gives an
    empty result with the same columns.
    """
    added = [(c, T.LongType()) for c in (*COUNTS, "lost_words")] + [
        ("clean_text", T.StringType()), ("base_failed", T.BooleanType()), ("kept", T.BooleanType())]
    names = {c for c, _ in added}
    docs = docs.select(*[docs[c] for c in docs.columns if c not in names])
    schema = T.StructType([*docs.schema.fields, *[T.StructField(c, t) for c, t in added]])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                m = measure(part.column(text_col))
                m["base_failed"] = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat * m["n_words"])
                m["kept"] = ~m["base_failed"] & (100 * m["lost_words"] <= max_lost * m["n_words"])
                yield to_batch([*part.columns, *[m[c] for c, _ in added]], schema)

    return docs.mapInArrow(judge, schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return judge_documents(docs).select("doc_id", *COUNTS, "base_failed", "kept", "lost_words")
