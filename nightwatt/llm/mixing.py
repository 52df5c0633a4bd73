"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words; its documents are repeated or thinned to meet
it. A document's expected number of copies is split into whole copies, which are certain,
and a fraction, which is an inclusion probability p. With a uniform draw u per document,
Pareto order sampling takes the documents with the smallest ``odds(u) / odds(p)`` until
the words still missing are filled: a sample of fixed size with unequal probabilities.

The order is never sorted as a whole. The ranks fall into narrow buckets whose sizes are
summed per source; only the documents of the one bucket in which a source's target falls
are put in order. A source with a third of all documents is therefore reduced before it
is shuffled, and no document text moves at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightwatt.llm.words import WORD
from nightwatt.sources.scratch import ScratchTables

#: Rank buckets per source. A source's boundary bucket holds about one part in so many
#: of its documents.
BUCKETS = 1 << 14


def word_count(text: str) -> Column:
    """Words of a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sizes`` (a row per source) with ``weights`` dealt out in turn to the sources in
    code point order, NULL last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sizes.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), turn % len(weights) + 1))


def allocate(sources: DataFrame, share: float, max_copies: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``.

    The targets add up to ``share`` times all sizes and are proportional to the weights,
    except that none exceeds ``max_copies`` times its source's size; what is cut off
    there goes to the others by weight. That is one water level: ordered by the level at
    which they fill up, the sources before some point are full and the rest share what
    the full ones leave.
    """
    full = F.col("source_size") * float(max_copies)
    order = Window.orderBy(full / F.col("weight"), F.col("source").isNull(), "source")
    before = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy()) * float(share)
    levels = sources.withColumn("_level", F.struct(F.row_number().over(order), ((everything - before) / rest).alias("up")))
    open_from = F.when(F.col("_level.up") * F.col("weight") <= full, F.col("_level"))
    level = F.min(open_from).over(Window.partitionBy())["up"]
    return (levels.withColumn("target", F.coalesce(F.least(full, level * F.col("weight")), full))
            .drop("_level"))


def mix_sources(docs: DataFrame, sources: DataFrame, scratch: ScratchTables, max_copies: float = 2.0,
                id_col: str = "doc_id", importance: str | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``copies`` and ``taken``.

    ``docs`` has ``source``, ``size`` and an id; ``sources`` comes from ``allocate``.
    ``copies`` times a document's ``size`` are the words ``taken``; per source they come
    within about half a document of the target. ``importance`` names a column of positive
    weights that shift copies between the documents of a source. The draw depends on
    the id and ``seed`` alone, so reruns agree and repeated rows are taken together. A
    NULL source is a source of its own; documents of size 0 are taken by chance and cost
    nothing. An empty table gives an empty result.
    """
    added = ("source_size", "target", "copies", "taken")
    docs = docs.select(*[docs[c] for c in docs.columns if c not in added])
    weight = F.coalesce(F.col(importance), F.lit(0)).cast("double") if importance else F.lit(1.0)
    hits = F.xxhash64(F.lit(seed), id_col)
    drawn = docs.withColumns({
        "_weight": weight, "_draw": (F.shiftrightunsigned(hits, 11) + 0.5) / float(1 << 53)})

    def with_ranks(rows: DataFrame, plan: DataFrame) -> DataFrame:
        plan = plan.withColumnRenamed("source", "_source")
        expected = F.least(F.lit(float(max_copies)), F.col("_rate") * F.col("_weight"))
        p = F.col("_expected") - F.col("_whole")
        odds = F.col("_draw") / (1 - F.col("_draw")) * (1 - p) / p
        return (rows.join(plan, rows["source"].eqNullSafe(plan["_source"])).drop("_source")
                .withColumn("_expected", expected).withColumn("_whole", F.floor("_expected"))
                .withColumn("_rank", F.when(p > 0, odds / (1 + odds)))
                .withColumn("_bucket", F.floor(F.col("_rank") * BUCKETS)))

    weighed = drawn.groupBy("source").agg(F.sum(F.col("size") * F.col("_weight")).alias("_weighed"))
    weighed = weighed.withColumnRenamed("source", "_s")
    plan = scratch.keep(sources.join(weighed, sources["source"].eqNullSafe(weighed["_s"])).select(
        "source", "source_size", "target",
        F.when(F.col("_weighed") > 0, F.col("target") / F.col("_weighed")).otherwise(0.0).alias("_rate")))

    ranked = with_ranks(drawn.select("source", "size", id_col, "_weight", "_draw"), plan)
    sums = scratch.keep(ranked.groupBy("source", "target", "_bucket").agg(
        F.sum("size").alias("_size"), F.sum(F.col("size") * F.col("_whole")).alias("_certain")))
    by_source = Window.partitionBy("source")
    missing = F.col("target") - F.sum("_certain").over(by_source)
    upto = F.sum("_size").over(by_source.orderBy("_bucket"))
    edge = (sums.withColumn("_missing", missing).where("_bucket is not null").withColumn("_upto", upto)
            .where((F.col("_upto") > F.col("_missing")) & (F.col("_upto") - F.col("_size") <= F.col("_missing")))
            .groupBy("source").agg(F.min(F.struct("_bucket", (F.col("_missing") - F.col("_upto") + F.col("_size"))
                                                  .alias("_room"))).alias("_edge"))
            .select(F.col("source").alias("_s"), "_edge"))
    inside = ranked.join(edge, ranked["source"].eqNullSafe(edge["_s"])).where("_bucket = _edge._bucket")
    filled = F.sum("size").over(Window.partitionBy("source").orderBy("_rank", id_col)
                                .rowsBetween(Window.unboundedPreceding, 0))
    last = (inside.withColumn("_filled", filled).where(F.col("_filled") - F.col("size") / 2 <= F.col("_edge._room"))
            .groupBy("source").agg(F.max("_rank").alias("_last")).withColumnRenamed("source", "_s2"))
    cuts = scratch.keep(
        plan.join(edge, plan["source"].eqNullSafe(edge["_s"]), "left")
        .join(last, plan["source"].eqNullSafe(last["_s2"]), "left")
        .select("source", "source_size", "target", "_rate",
                # without an edge every fraction is taken; without a document inside it, none from there on
                F.when(F.col("_edge").isNull(), 1.0)
                .otherwise(F.coalesce("_last", F.col("_edge._bucket") / BUCKETS - 1e-12)).alias("_cut")))
    chosen = F.coalesce((F.col("_rank") <= F.col("_cut")).cast("long"), F.lit(0))
    return (with_ranks(drawn, cuts).withColumn("copies", F.col("_whole") + chosen)
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*[c for c in docs.columns], *added))


def mix_documents(docs: DataFrame, scratch: ScratchTables, weights: Sequence[float] = (5, 2, 1),
                  share: float = 1.5, max_copies: float = 2.0) -> DataFrame:
    """``docs`` (doc_id, source, size, ...) mixed so that its sources weigh ``weights`` in
    turn and take ``share`` times all words; see ``mix_sources`` for the columns."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = scratch.keep(allocate(cycled_weights(sizes, weights), share, max_copies))
    return mix_sources(docs, sources, scratch, max_copies)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from every document of the corpus, with its source's size and target."""
    scratch = ScratchTables(spark, "mixing")
    docs = scratch.keep(spark.read.parquet(f"{source_dir}/documents.parquet")
                        .select("doc_id", "source", word_count("text").alias("size")))
    return mix_documents(docs, scratch).select(
        "doc_id", "size", F.col("source_size").cast("long"), "target", "taken", "source", "copies")
