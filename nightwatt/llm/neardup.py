"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document is reduced to a MinHash signature of its word shingles. Each tree of the
forest is one sorted order of all signatures, starting at another of their positions, so
documents with a long common prefix are neighbours. A region of such neighbours is
compared at the shallowest depth at which it is small; a region that stays large is
compared with its most central document at every depth on the way down, so the work per
order is linear in the number of documents even if a third of them are near copies.
Tasks look at stretches of an order; regions that reach into several stretches share one
center.

Texts with equal shingle sets are one document from the start. Candidate links are
confirmed on the full sets: first each document's likeliest ones, then, between documents
that are not connected yet, all others. Links inside a group found so far cannot change
it and need no check.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatt.llm.words import mixed, owners, shingles, slices, to_batch
from nightwatt.operators.graph import connected_components
from nightwatt.sources.scratch import ScratchTables

#: Positions of a signature, two bytes each, and the sorted orders made of them.
POSITIONS, TREES = 64, 8
#: Bits that tell documents with equal signatures apart.
BINS = 512
#: Positions that the rows of one region share in the first search; each later one doubles them.
PREFIX = 2
#: Documents that are compared all with all within one region.
REGION = 24
#: Rows of a sorted order looked at together.
STRETCH = 50_000
#: Bits for each key of a bitmap that tells rows with other keys apart, and its bits at most (32 MB).
KEY_BITS, MOST_BITS = 16, 1 << 28


def signatures(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A row of ``POSITIONS`` 16-bit minima for every set; zeros for an empty one."""
    out = np.zeros((len(offsets) - 1, POSITIONS), np.uint16)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        odd = mixed(np.arange(1, POSITIONS + 1)) | np.uint64(1)
        for k in range(POSITIONS):
            low = np.minimum.reduceat(values * odd[k], offsets[:-1][full])
            out[full, k] = mixed(low) & np.uint64(0xFFFF)
    return out


def fine_bits(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``BINS`` bits for every set of sorted values: one of the least value in each bin."""
    out = np.zeros((len(offsets) - 1, BINS), bool)
    text, bin_ = owners(offsets), (values >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.ones(len(values), bool)
    first[1:] = (text[1:] != text[:-1]) | (bin_[1:] != bin_[:-1])
    out[text[first], bin_[first]] = (mixed(values[first]) & np.uint64(1)).astype(bool)
    return np.packbits(out, axis=1)


def signed_documents(docs: DataFrame, width: int) -> DataFrame:
    """(id, n, content, signature, fine) per document: the size of its shingle set, 16 bytes
    that tell sets apart, its signature, and bits that tell equal signatures apart."""
    schema = T.StructType([docs.schema["id"], T.StructField("n", T.LongType()),
                           *[T.StructField(c, T.BinaryType()) for c in ("content", "signature", "fine")]])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                offsets, values = shingles(part.column("text"), width)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values ^ np.uint64(salt)), dtype=np.uint64)])
                        for salt in (11, 77)]
                content = np.stack([s[offsets[1:]] - s[offsets[:-1]] for s in sums], axis=1)
                yield to_batch([part.column("id"), np.diff(offsets), [r.tobytes() for r in content],
                                [r.tobytes() for r in signatures(offsets, values)],
                                [r.tobytes() for r in fine_bits(offsets, values)]], schema)

    return docs.mapInArrow(sign, schema)


def alike_in(rows: np.ndarray, one: np.ndarray) -> np.ndarray:
    """The share of positions in which each signature equals ``one``."""
    return (rows == one).mean(axis=1)


def center_of(rows: np.ndarray) -> int:
    """The signature that agrees most with an even sample of all."""
    some = rows[np.linspace(0, len(rows) - 1, 32).astype(int)]
    return int(np.argmax(sum((rows == s).sum(axis=1) for s in some)))


def region_pairs(rows: np.ndarray, least: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(i, j, share of equal positions) of likely links between sorted signatures."""
    found = []
    work = [(0, len(rows), 0)]
    while work:
        low, high, depth = work.pop()
        part = rows[low:high]
        if 1 < high - low <= REGION and depth:
            i, j = np.triu_indices(high - low, 1)
            alike = (part[i] == part[j]).mean(axis=1)
            likely = alike >= least
            if likely.any():
                found.append((low + i[likely], low + j[likely], alike[likely]))
            continue
        if high - low < 2:
            continue
        if depth:
            center = center_of(part)
            alike = alike_in(part, part[center])
            alike[center] = 0
            likely = np.flatnonzero(alike >= least)
            found.append((low + likely, np.full(len(likely), low + center), alike[likely]))
        if depth < POSITIONS:
            cuts = np.flatnonzero(part[1:, depth] != part[:-1, depth]) + 1
            edges = np.concatenate([[0], cuts, [len(part)]])
            for k in np.flatnonzero(np.diff(edges) > 1):
                work.append((low + int(edges[k]), low + int(edges[k + 1]), depth + 1))
    return found


def open_regions(rows: np.ndarray, prefix: int) -> list[tuple[int, float]]:
    """(center, how well it agrees with the others) of the regions of sorted signatures that
    are large or lie at an end, where they may go on. A few rows do not tell a center."""
    cuts = np.flatnonzero((rows[1:, :prefix] != rows[:-1, :prefix]).any(axis=1)) + 1
    edges, found = np.concatenate([[0], cuts, [len(rows)]]), []
    for k in np.unique([0, len(edges) - 2, *np.flatnonzero(np.diff(edges) > REGION)]):
        part = rows[edges[k]:edges[k + 1]]
        center = center_of(part)
        found.append((int(edges[k]) + center, float(alike_in(part, part[center]).mean()) if len(part) > REGION else 0.0))
    return found


def in_orders(signed: DataFrame, prefix: int) -> DataFrame:
    """(id, n, region, turned): every signature once per tree, starting at the tree's position.
    ``region`` is the tree and the first ``prefix`` positions."""
    turns = [F.struct(F.lit(bytes([t])).alias("tree"), F.concat(
        F.substring("signature", 2 * t * (POSITIONS // TREES) + 1, 2 * POSITIONS),
        F.substring("signature", 1, 2 * t * (POSITIONS // TREES))).alias("turned")) for t in range(TREES)]
    return signed.select("id", "n", "fine", F.explode(F.array(*turns)).alias("o")).select(
        "id", "n", "fine", F.concat("o.tree", F.substring("o.turned", 1, 2 * prefix)).alias("region"), "o.turned")


def with_likely_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """All ``rows`` whose key is in ``keys``, a table of one column, and few others.

    A join with many keys shuffles every row, also those that find no partner. Each task gets
    a bitmap of the hashed keys instead and drops most of these rows where it reads them.
    """
    key, bits = keys.columns[0], min(MOST_BITS, KEY_BITS * max(1, keys.count()))
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    bucket, at = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = keys.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bitmap), (bucket == F.col("_bucket")) & (F.getbit(byte, (at % 8).cast("int")) == 1), "left_semi")


def signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, POSITIONS)


def neighbour_links(signed: DataFrame, least: float, percent: int, prefix: int, tasks: int | None) -> DataFrame:
    """(a, b, alike) of likely links inside each stretch of each order, and, with ``region``
    and without ``b``, the center of every region at the border of a stretch."""
    orders = in_orders(signed, prefix).drop("fine")
    orders = orders.repartitionByRange(*([tasks] if tasks else []), "region", "turned").sortWithinPartitions("region", "turned")
    id_type = signed.schema["id"].dataType
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type), T.StructField("alike", T.DoubleType()),
                           T.StructField("region", T.BinaryType()), T.StructField("turned", T.BinaryType())])

    def compare(ids: np.ndarray, n: np.ndarray, regions: list[bytes], rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        tree = np.array([r[0] for r in regions])
        a, b, agree = [ids[:0]], [ids[:0]], [np.zeros(0)]
        for t in np.unique(tree):
            own = np.flatnonzero(tree == t)
            for i, j, alike in region_pairs(rows[own], least):
                i, j = own[i], own[j]
                fits = 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
                a.append(np.minimum(ids[i], ids[j])[fits])
                b.append(np.maximum(ids[i], ids[j])[fits])
                agree.append(alike[fits])
            for center, score in open_regions(rows[own], prefix):
                at = own[center]
                yield to_batch([ids[at:at + 1], [None], [score], [regions[at]], [rows[at].tobytes()]], schema)
        none = pa.nulls(sum(map(len, a)))
        yield to_batch([np.concatenate(a), np.concatenate(b), np.concatenate(agree), none, none], schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, n, regions, rows = [], [], [], []
        for batch in batches:
            ids.append(batch.column("id").to_numpy(zero_copy_only=False))
            n.append(batch.column("n").to_numpy(zero_copy_only=False))
            regions += batch.column("region").to_pylist()
            rows.append(signature_rows(batch.column("turned")))
            if len(regions) >= STRETCH:
                i, m, r = np.concatenate(ids), np.concatenate(n), np.concatenate(rows)
                yield from compare(i, m, regions, r)
                ids, n, regions, rows = [i[-REGION:]], [m[-REGION:]], regions[-REGION:], [r[-REGION:]]
        if regions:
            yield from compare(np.concatenate(ids), np.concatenate(n), regions, np.concatenate(rows))

    return orders.mapInArrow(search, schema)


@F.arrow_udf(T.BinaryType())
def majority(groups: pa.Array) -> pa.Array:
    """For each list of equally long bit strings, the bits that most of them have."""
    return pa.array([np.packbits(np.mean([np.unpackbits(np.frombuffer(b, np.uint8)) for b in bits], axis=0) > 0.5).tobytes()
                     for bits in groups.to_pylist()], pa.binary())


@F.arrow_udf(T.IntegerType())
def equal_bits(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(len(c), -1) for c in (a, b))
    return pa.array(BINS - np.unpackbits(x ^ y, axis=1).sum(axis=1, dtype=np.int32))


def true_centers(signed: DataFrame, likely: DataFrame, prefix: int) -> DataFrame:
    """(region, center, center_n, center_turned): of the rows whose signature equals that of the
    ``likely`` center, the one that agrees best with what most of its region has in common.

    In a large group some copies have their original's signature by chance, but only the
    original is alike to all.
    """
    members = with_likely_key(in_orders(signed, prefix), likely.select("region")).join(likely, "region")
    some = Window.partitionBy("region").orderBy(F.xxhash64("id"), "id")
    common = (members.select("region", "id", "fine").withColumn("_n", F.row_number().over(some)).where(F.col("_n") <= 64)
              .groupBy("region").agg(F.collect_list("fine").alias("fine")).select("region", majority("fine").alias("common")))
    return (members.where("turned = center_turned").join(common, "region")
            .select("region", "center_turned", "id", "n", equal_bits("fine", "common").alias("equal"))
            .groupBy("region", "center_turned").agg(F.max(F.struct("equal", "id", "n")).alias("c"))
            .select("region", F.col("c.id").alias("center"), F.col("c.n").alias("center_n"), "center_turned"))


def links_to_centers(signed: DataFrame, centers: DataFrame, least: float, percent: int, prefix: int) -> DataFrame:
    """(a, b, alike, id) for every row in a region of ``centers``: its link with the region's
    center, or without a and b if the two are not alike. ``id`` is the row's own."""
    met = with_likely_key(in_orders(signed, prefix), centers.select("region")).join(centers, "region").where("id != center")
    id_type = signed.schema["id"].dataType
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type), T.StructField("alike", T.DoubleType()),
                           T.StructField("id", id_type)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids, center, n, m = (batch.column(c).to_numpy() for c in ("id", "center", "n", "center_n"))
                alike = (signature_rows(batch.column("turned")) == signature_rows(batch.column("center_turned"))).mean(axis=1)
                no = (alike < least) | (100 * np.minimum(n, m) < percent * np.maximum(n, m))
                yield to_batch([pa.array(np.minimum(ids, center), mask=no), pa.array(np.maximum(ids, center), mask=no), alike, ids], schema)

    return met.select("id", "n", "turned", "center", "center_n", "center_turned").mapInArrow(compare, schema)


def candidate_links(signed: DataFrame, least: float, percent: int, scratch: ScratchTables) -> DataFrame:
    """(a, b, alike), a < b: documents that lie together in some order, whose signatures
    agree in at least ``least`` of their positions and whose sizes allow a link.

    Stretches are searched alone. A region that is large or reaches into several of them gets
    one center for all, with which every row of it is compared. Rows like none of the centers
    they met are searched again among themselves, in regions that share more, until none are
    left or all fit one stretch.
    """
    links, rows, prefix, tasks = [], signed, PREFIX, None
    while True:
        found = scratch.keep(neighbour_links(rows, least, percent, prefix, tasks))
        links.append(found.where("b IS NOT NULL").select("a", "b", "alike"))
        likely = scratch.keep(found.where("b IS NULL").groupBy("region").agg(
            F.max(F.struct("alike", "turned")).alias("c"), F.count(F.lit(1)).alias("stretches"))
            .where("stretches > 1 OR c.alike > 0").select("region", F.col("c.turned").alias("center_turned")))
        if tasks or likely.isEmpty():
            break
        centers = scratch.keep(true_centers(rows, likely, prefix))
        met = scratch.keep(links_to_centers(rows, centers, least, percent, prefix))
        links.append(met.where("a IS NOT NULL").select("a", "b", "alike"))
        alone = scratch.keep(met.groupBy("id").agg(F.count("a").alias("links")).where("links = 0").select("id"))
        left = alone.count()
        if not left or prefix == POSITIONS:
            break
        rows, prefix = scratch.keep(signed.join(alone, "id", "left_semi")), 2 * prefix
        tasks = 1 if left * TREES < STRETCH else None
    return reduce(DataFrame.unionAll, links).groupBy("a", "b").agg(F.max("alike").alias("alike"))


def linked_texts(texts: DataFrame, ends: DataFrame) -> DataFrame:
    """(id, text) once for every id in ``ends``."""
    return with_likely_key(texts, ends).join(ends, "id", "left_semi").dropDuplicates(["id"])


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share ``percent`` of their union or more."""
    both = (pairs.select("a", "b").join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b"))
    schema = T.StructType([pairs.schema["a"], pairs.schema["b"]])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                sides = [shingles(part.column(c), width) for c in ("text_a", "text_b")]
                linked = []
                for i in range(len(part)):
                    x, y = (v[o[i]:o[i + 1]] for o, v in sides)
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * common >= percent * (len(x) + len(y) - common))
                yield to_batch([part.column("a"), part.column("b")], schema).filter(pa.array(linked, pa.bool_()))

    return both.mapInArrow(check, schema)


def near_duplicates(docs: DataFrame, scratch: ScratchTables, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) per document.

    Documents are linked if the sets of their ``width``-word shingles share ``percent`` or
    more of their union. ``component_id`` is the smallest id that links lead to and
    ``kept`` marks the document that has it. Ids are whole numbers; rows that repeat an id
    with one text are one document. NULL and empty texts are linked with nothing. An empty
    table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = scratch.keep(signed_documents(texts, width))
    first = scratch.keep(signed.where("n > 0").groupBy("n", "content").agg(F.min("id").alias("first")))
    distinct = scratch.keep(signed.join(first, signed["id"] == first["first"], "left_semi").dropDuplicates(["id"]))
    # 64 positions estimate the likeness to within 0.05; four times that below the bound is safe
    links = scratch.keep(candidate_links(distinct, percent / 100 - 0.2, percent, scratch))
    ends = scratch.keep(links.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    needed = scratch.keep(linked_texts(texts, ends))

    likely = links.where(F.col("alike") >= percent / 100)
    best = (links.groupBy("a").agg(F.max(F.struct("alike", "b")).alias("m")).select("a", F.col("m.b").alias("b"))
            .unionByName(links.groupBy("b").agg(F.max(F.struct("alike", "a")).alias("m")).select(F.col("m.a").alias("a"), "b"))
            .unionByName(likely.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")).distinct())
    sure = scratch.keep(confirmed(best, needed, width, percent))
    groups = scratch.keep(connected_components(sure, scratch))
    side = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"_{c}"))
    open_ = (links.join(best, ["a", "b"], "left_anti").join(side("a"), "a", "left").join(side("b"), "b", "left")
             .where(F.coalesce("_a", "a") != F.coalesce("_b", "b")))
    more = scratch.keep(confirmed(open_, needed, width, percent))
    groups = scratch.keep(connected_components(sure.unionByName(more), scratch))

    labels = first.join(groups, first["first"] == groups["node"], "left").select(
        "n", "content", F.coalesce("component", "first").alias("component_id"))
    labelled = signed.select("id", "n", "content").join(scratch.keep(labels), ["n", "content"], "left")
    component = F.coalesce("component_id", "id")
    return labelled.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                           (F.col("id") == component).alias("kept"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, 85 percent in common."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, ScratchTables(spark, "near-duplicates"), width=3, percent=85)
