"""Shards of near equal bytes that keep like documents together: the leaves of a k-d tree.

A node covers a range of shards. It is split along the metadata dimension in which its
documents differ most, at the value that deals their bytes out in proportion to the shards
on either side. Medians are found by counting bytes per bin and looking into the bin that
holds the median, for all nodes of a level at once; the driver sees one row per node.

Equal values of a dimension may hold more than a shard. They are told apart by the group
of a document (equal texts, say) and then by its key. A group has one place in every
dimension, so it stays whole unless it is large and lies on a border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatt.sources.scratch import ScratchTables

#: Bits of a position: its value in a dimension, its group's hash, its key's hash.
VALUE_BITS, GROUP_BITS, KEY_BITS = 20, 22, 21
POSITION_BITS = VALUE_BITS + GROUP_BITS + KEY_BITS
#: Bits that one pass over the table settles.
PASS_BITS = 14
#: A border may miss its place by this share of one shard's bytes.
TOLERANCE = 1e-3
#: Rows that are numbered together, about.
BLOCK_ROWS = 100_000


def scaled(rows: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension as a whole number of ``VALUE_BITS`` bits.

    Numbers keep their order between the least and the greatest of the table; NULL and NaN
    are the least. Text is spread by its hash, so that equal values lie together.
    """
    top = (1 << VALUE_BITS) - 1
    text = [isinstance(rows.schema[d].dataType, T.StringType) for d in dimensions]
    value = [F.lit(0.0) if t else F.nanvl(F.col(d).cast("double"), F.lit(None)) for d, t in zip(dimensions, text)]
    ends = rows.agg(*[f(v) for v in value for f in (F.min, F.max)]).first()
    found = []
    for i, d in enumerate(dimensions):
        low, high = ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0
        share = (value[i] - F.lit(low)) / F.lit(high - low if high > low else 1.0)
        found.append(F.shiftrightunsigned(F.xxhash64(d), 64 - VALUE_BITS) if text[i]
                     else F.coalesce(F.floor(share * top), F.lit(0)))
    return found


def leaf(levels: list[tuple[list[int], list[int], list[int]]], positions: Column) -> Column:
    """The shard of a row with these ``positions``, one per dimension.

    A node is known by its first shard. Each level holds three lists indexed by node: the
    dimension to look at, the position from which a row moves on, and how far it moves.
    """
    if not levels:
        return F.lit(0)
    tree = F.array(*[F.struct(F.lit(dimension).alias("dimension"), F.lit(border).cast("array<bigint>").alias("border"),
                              F.lit(step).alias("step")) for dimension, border, step in levels])
    return F.aggregate(tree, F.lit(0), lambda node, level: node + F.when(
        F.get(positions, F.get(level["dimension"], node)) >= F.get(level["border"], node),
        F.get(level["step"], node)).otherwise(F.lit(0)))


def grow_tree(rows: DataFrame, shards: int, size: str, dimensions: int) -> list[tuple[list, list, list]]:
    """The levels of the tree whose leaves are ``shards`` shards with about equal sums of
    ``size``. ``rows`` have their ``dimensions`` positions in ``_positions``."""
    levels, width = [], {0: shards}  # the shards that each node covers
    rows = rows.select(F.col(size).alias("size"), "_positions")
    while max(width.values()) > 1:
        levels.append(split_level(rows.withColumn("node", leaf(levels, F.col("_positions"))), width, dimensions, shards))
        for node, step in enumerate(levels[-1][2]):
            if step:
                width[node + step] = width[node] - step
                width[node] = step
    return levels


def split_level(rows: DataFrame, width: dict[int, int], dimensions: int, shards: int) -> tuple[list, list, list]:
    """The splits of all nodes that cover more than one shard."""
    highest = (1 << POSITION_BITS) - 1
    dimension, border = [0] * shards, [highest] * shards
    step = [width.get(n, 0) // 2 for n in range(shards)]
    value = [F.shiftright(F.col("_positions")[i], GROUP_BITS + KEY_BITS) for i in range(dimensions)]
    found = rows.groupBy("node").agg(F.sum("size").alias("bytes"), *[
        (F.max(v) - F.min(v)).alias(f"width{i}") for i, v in enumerate(value)]).collect()
    wanted, allowed = [0.0] * shards, [0.0] * shards
    for r in found:
        n, held = r["node"], r["bytes"] or 0
        dimension[n] = max(range(dimensions), key=lambda i: r[f"width{i}"])
        wanted[n], allowed[n] = held * step[n] / width[n], TOLERANCE * held / width[n]
    splitting = {r["node"] for r in found if step[r["node"]]}
    at = rows.select("node", "size", F.get("_positions", F.get(F.lit(dimension), "node")).alias("position"))
    prefix, shift = [0] * shards, POSITION_BITS
    while splitting:
        # per node, the bytes of each bin inside the bin that was chosen before
        below = max(0, shift - PASS_BITS)
        inside = F.shiftright("position", shift) == F.get(F.lit(prefix).cast("array<bigint>"), "node")
        bins = (at.where(F.col("node").isin(sorted(splitting)) & inside)
                .groupBy("node", F.shiftright("position", below).alias("bin"))
                .agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")))
        bins = bins.withColumn("upto", F.sum("bytes").over(Window.partitionBy("node").orderBy("bin")))
        bin_ = F.struct("bin", "bytes", "upto")
        reached = F.col("upto") >= F.get(F.lit(wanted), "node")
        for r in bins.groupBy("node").agg(F.coalesce(F.min(F.when(reached, bin_)), F.max(bin_)).alias("median")).collect():
            n, (chosen, held, upto) = r["node"], r["median"]
            before = upto - held
            if held <= allowed[n] or not below:
                nearer_end = upto - wanted[n] < wanted[n] - before
                border[n] = min(highest, (chosen + nearer_end) << below)
                splitting.discard(n)
            prefix[n], wanted[n] = chosen, wanted[n] - before
        shift = below
    return dimension, border, step


def numbered(rows: DataFrame, key: list[str], scratch: ScratchTables) -> DataFrame:
    """``rows`` with ``slot``, their place in their ``shard`` from 0 without gaps. Blocks of
    rows are numbered apart, so no task holds a shard."""
    blocks = 1 + rows.count() // BLOCK_ROWS
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*key), F.lit(blocks)))
    sizes = rows.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_block")
    starts = scratch.keep(sizes.select("shard", "_block", (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_start")))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(*key)) - 1
    return (rows.withColumn("_place", place).join(starts, ["shard", "_block"])
            .withColumn("slot", F.col("_start") + F.col("_place")).drop("_block", "_place", "_start"))


def shard_documents(table: DataFrame, target_bytes: int, scratch: ScratchTables, size: str = "size",
                    dimensions: tuple[str, ...] = ("source", "lang", "length"), group: tuple[str, ...] = ("text",),
                    key: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``table`` with ``shard`` and ``slot``; each shard holds about ``target_bytes`` of ``size``.

    ``dimensions`` are columns of numbers or text. Rows equal in ``group`` stay together,
    also if their dimensions differ, unless a border cuts through them; rows equal in
    ``group`` and ``key`` always do. A NULL
    size counts nothing, a NULL dimension is a value of its own, and columns named
    ``shard`` or ``slot`` are replaced. A document larger than a shard makes its shard
    larger. An empty table gives an empty result.

    The text itself need not be a column: project to what the shards should hold, and
    give a hash as the group.
    """
    table = table.drop("shard", "slot").withColumn("_group", F.xxhash64(*group))
    homes = table.groupBy("_group").agg(*[F.min(d).alias(f"_home{i}") for i, d in enumerate(dimensions)])
    rows = scratch.keep(table.join(homes, "_group"))
    tie = (F.shiftleft(F.shiftrightunsigned("_group", 64 - GROUP_BITS), KEY_BITS)
           + F.shiftrightunsigned(F.xxhash64(*key), 64 - KEY_BITS))
    values = scaled(rows, [f"_home{i}" for i in range(len(dimensions))])
    rows = rows.withColumn("_positions", F.array(*[F.shiftleft(v.cast("long"), GROUP_BITS + KEY_BITS) + tie for v in values]))
    total = rows.agg(F.sum(size)).first()[0] or 0
    levels = grow_tree(rows, max(1, -(-total // max(1, target_bytes))), size, len(dimensions))
    placed = rows.withColumn("shard", leaf(levels, F.col("_positions"))).select(*table.drop("_group").columns, "shard")
    return numbered(placed, list(key), scratch)


def document_shards(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """All documents in ``shards`` shards of near equal bytes, with a checksum of each text."""
    scratch = ScratchTables(spark, "shards")
    docs = scratch.keep(spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "lang", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.log2(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("length"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("text_hash")))
    total = docs.agg(F.sum("size")).first()[0] or 0
    placed = shard_documents(docs, -(-total // shards), scratch, group=("text_hash",))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
