"""How the sources of a language differ in their words.

A word is a run of letters: A-Z in either case, and anything outside ASCII. Shares of words
are whole billionths with one added occurrence per word, and the gain of a share p over a
share q is floor((p - q)^2 / q), so all sums are exact.

Words with the same count in a source and the same count in its language gain the same. They
are ranked as one cell with its number of words, and only cells that reach the top are
expanded into words. Sources are compared over the words that at least one of them has;
what all other words add follows from their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatt.llm.words import owners, slices, split_words, to_batch
from nightwatt.sources.scratch import ScratchTables

_COUNTS = T.StructType([T.StructField(n, t) for n, t in (
    ("lang", T.StringType()), ("source", T.StringType()), ("term", T.StringType()),
    ("count", T.LongType()), ("docs", T.LongType()))])
_VALUES = T.StructType([T.StructField(n, T.LongType()) for n in ("id", "other", "value")])


def letters_only(texts: pa.Array) -> pa.Array:
    """``texts`` with A-Z in lower case and every other ASCII character as a blank."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = ord(" ")
    table[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.string())])
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(table[held].tobytes()))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per (lang, source), for every slice of text; a
    NULL term stands for the group itself."""
    for batch in batches:
        for part in slices(batch, "text", 8 << 20):
            offsets, words = split_words(letters_only(part.column("text")))
            names = [pc.fill_null(part.column(c), "").dictionary_encode() for c in ("lang", "source")]
            lang, source = (n.indices.to_numpy() for n in names)
            groups, group = np.unique(lang.astype(np.int64) * len(names[1].dictionary) + source, return_inverse=True)
            coded = words.dictionary_encode()
            terms = max(1, len(coded.dictionary))
            pairs, count = np.unique(owners(offsets) * terms + coded.indices.to_numpy(), return_counts=True)
            cells, cell = np.unique(group[pairs // terms] * terms + pairs % terms, return_inverse=True)
            of = np.concatenate([groups[cells // terms], groups])
            yield to_batch([names[0].dictionary.take(pa.array(of // len(names[1].dictionary))),
                            names[1].dictionary.take(pa.array(of % len(names[1].dictionary))),
                            pa.concat_arrays([coded.dictionary.take(pa.array(cells % terms)), pa.nulls(len(groups), pa.string())]),
                            np.concatenate([np.bincount(cell, count, len(cells)), np.zeros(len(groups))]).astype(np.int64),
                            np.concatenate([np.bincount(cell, minlength=len(cells)), np.zeros(len(groups))]).astype(np.int64)], _COUNTS)


def share(count: str, total: str) -> Column:
    """Billionths of a word with ``count`` occurrences among ``total``, rounded up."""
    return F.expr(f"1 + (1000000000 * CAST({count} + 1 AS DECIMAL(20, 0))) div CAST({total} AS DECIMAL(20, 0))")


def gain(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def gains(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def shared_gains(terms: np.ndarray, source: np.ndarray, share: np.ndarray, rest: np.ndarray,
                 pairs: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(source, item, value) of the words that two sources share, less what either alone
    would count for them. Rows are ordered by their word, ``terms`` numbers it; about
    ``pairs`` pairs are looked at together."""
    first, size = (np.unique(terms, return_index=True, return_counts=True)[i][terms - terms[0]] for i in (1, 2))
    upto, at = np.cumsum(size), 0
    while at < len(terms):
        end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + pairs)))
        n = size[at:end]
        own = np.repeat(np.arange(at, end), n)
        other = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:end], n)
        own, other = own[source[own] != source[other]], other[source[own] != source[other]]
        value = (gains(share[own], share[other]) - gains(share[own], rest[other])
                 - gains(rest[own], share[other]) + gains(rest[own], rest[other]))
        order = np.lexsort((source[other], source[own]))
        a, b = source[own][order], source[other][order]
        new = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(a)])
        if len(new):
            yield a[new], b[new], np.add.reduceat(value[order], new)
        at = end


def compare_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``shared_gains`` of rows (lang, term, source, share, rest) in the order of lang and term."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = (pa.concat_tables([held, rows]) if held is not None else rows).combine_chunks()
        new = np.zeros(len(rows), bool)
        for name in ("lang", "term"):
            new[1:] |= pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy()
        whole = int(np.flatnonzero(new)[-1]) if new.any() else 0  # the last word may go on
        yield from shared_batches(rows[:whole], np.cumsum(new)[:whole])
        held = rows[whole:]
    if held is not None:
        yield from shared_batches(held, np.zeros(len(held), np.int64))


def shared_batches(rows: pa.Table, terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    if len(rows):
        for found in shared_gains(terms, *(rows[c].to_numpy() for c in ("source", "share", "rest"))):
            yield to_batch(list(found), _VALUES)


def ranked_sources(scored: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed gain of each source over each other one of its
    language. ``share`` is a word's, ``rest`` that of a word the source lacks."""
    others = groups.select("lang", F.col("id").alias("other"), F.col("source").alias("item"), F.col("rest").alias("item_rest"))
    pairs = groups.join(others, "lang").where("id != other")
    cells = scored.groupBy("id", "share").agg(F.count(F.lit(1)).alias("n"))
    lacked = pairs.select("id", "other", (gain("rest", "item_rest") * F.col("terms")).alias("value"))
    own = pairs.join(cells, "id").select(
        "id", "other", ((gain("share", "item_rest") - gain("rest", "item_rest")) * F.col("n")).alias("value"))
    theirs = pairs.join(cells.select(F.col("id").alias("other"), F.col("share").alias("item_share"), "n"), "other").select(
        "id", "other", ((gain("rest", "item_share") - gain("rest", "item_rest")) * F.col("n")).alias("value"))
    shared = (scored.select("lang", "term", F.col("id").alias("source"), "share", "rest").repartition("lang", "term")
              .sortWithinPartitions("lang", "term").mapInArrow(compare_shared, _VALUES))
    summed = reduce(DataFrame.unionAll, [v.groupBy("id", "other").agg(F.sum("value").alias("value"))
                                         for v in (lacked, own, theirs, shared)])
    values = summed.groupBy("id", "other").agg(F.sum("value").alias("value"))
    return values.join(pairs, ["id", "other"]).select("lang", "source", "item", "value")


def ranked_terms(scored: DataFrame, scratch: ScratchTables, top: int) -> DataFrame:
    """(lang, source, item, value, rank): the ``top`` words that gain most in each source over
    their language, equal ones in the order of their bytes."""
    better = scored.where("share > lang_share")
    cells = (better.groupBy("id", "count", "lang_count")
             .agg(F.count(F.lit(1)).alias("n"), F.first(gain("share", "lang_share")).alias("value")))
    falling = Window.partitionBy("id").orderBy(F.desc("value"))
    reached = scratch.keep(
        cells.groupBy("id", "value").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top)
        .withColumn("before", F.sum("n").over(falling) - F.col("n")).where(F.col("before") < top).drop("n", "place"))
    equal = Window.partitionBy("id", "value").orderBy("term")
    return (better.withColumn("value", gain("share", "lang_share")).join(reached, ["id", "value"])
            .withColumn("place", F.row_number().over(equal)).where(F.col("place") <= top)
            .withColumn("rank", (F.col("before") + F.col("place")).cast("int")).where(F.col("rank") <= top)
            .select("lang", "source", F.col("term").alias("item"), "value", "rank"))


def compare_sources(docs: DataFrame, scratch: ScratchTables, min_docs: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every pair of ``lang`` and ``source``.

    Part ``pair`` ranks all other sources of the language, part ``term`` the ``top`` words
    that the source uses more than its language does. Only words in at least ``min_docs``
    documents of the language count. NULL in ``lang``, ``source`` or ``text`` reads as an
    empty string; repeated rows are documents of their own; other columns are ignored; an
    empty table gives an empty result.
    """
    counts = scratch.keep(docs.select("lang", "source", "text").mapInArrow(count_terms, _COUNTS)
                          .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    kept = (counts.where("term IS NOT NULL").groupBy("lang", "term")
            .agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs"))
    words = scratch.keep(counts.drop("docs").join(kept, ["lang", "term"]))
    totals = words.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_total"))
    groups = scratch.keep(
        counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("none", F.lit(0)).withColumn("all", F.greatest(F.col("total") + F.col("terms"), F.lit(1)))
        .select(F.monotonically_increasing_id().alias("id"), "lang", "source", "terms", "all", (F.col("lang_total") + F.col("terms")).alias("lang_all"), share("none", "all").alias("rest")))
    scored = scratch.keep(words.join(groups, ["lang", "source"]).select(
        "id", "lang", "source", "term", "count", "lang_count", "rest", share("count", "all").alias("share"),
        share("lang_count", "lang_all").alias("lang_share")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = ranked_sources(scored, groups).withColumn("rank", F.row_number().over(by_value))
    return (pairs.withColumn("part", F.lit("pair")).unionByName(ranked_terms(scored, scratch, top).withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each source of the corpus differs from the others and from its language."""
    return compare_sources(spark.read.parquet(f"{source_dir}/documents.parquet"), ScratchTables(spark, "divergence"))


def source_divergence_sql() -> str:
    """The same over a table ``documents``, in DuckDB's dialect."""
    return resources.files("nightwatt.llm").joinpath("source_divergence.sql").read_text()
