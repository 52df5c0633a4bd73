"""Exact search for the largest inner products, longest vectors first.

Vectors are packed into blocks by descending length and stream past blocks of queries.
The longest block is scored first, and a block of queries is sent only those blocks of
vectors that are long enough to beat what it has found there. Two bounds by Cauchy and Schwarz save work without changing the result: once a query's
k-th best score exceeds its length times that of the next block, no later vector can
enter; and inside a block, the first coordinates after a rotation that gathers the
variance in front (from a singular value decomposition), plus the product of what is
left of both lengths, bound each score before it is computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatt.llm.whitening import equally_long
from nightwatt.llm.words import to_batch
from nightwatt.sources.scratch import ScratchTables

#: Vectors of a block, queries of a block, and the tasks that share a block of queries. The
#: vectors are sent once for every ``QUERIES`` queries.
BLOCK, QUERIES, STRIPES = 2048, 1024, 16
#: Vectors from which the rotation is fitted. Any rotation gives the same result.
SAMPLE = 4096

_PACKED = "longest double, ids binary, rows binary"


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, scale: float = 256.0) -> DataFrame:
    """(id, v, length) with v = floor(scale * x) per component. Vectors that are NULL or
    empty, or hold a NULL or non-finite component, are left out."""
    x = F.transform(vector_col, lambda c: F.floor(F.lit(scale) * c.cast("double")).cast("double"))
    sound = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c.cast("double"))
                     & (F.abs(c.cast("double")) < float("inf")))
    return (table.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & sound)
            .select(F.col(id_col).cast("long").alias("id"), x.alias("v"))
            .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, c: s + c * c))))


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors in order of descending length."""
    schema = T._parse_datatype_string(_PACKED)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                ids = part.column("id").to_numpy()
                yield to_batch([[part.column("length")[0].as_py()], [ids.tobytes()],
                                [part.column("v").flatten().to_numpy().tobytes()]], schema)

    return (vectors.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
            .mapInArrow(pack, schema).withColumn("block", F.monotonically_increasing_id()))


def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the vectors of a block."""
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["rows"]).reshape(len(ids), -1)


def rotation(vectors: DataFrame) -> np.ndarray:
    """Right singular vectors of a bounded sample, the strongest first."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").collect()
    if not sample:
        return np.eye(1)
    return np.linalg.svd(np.array([r["v"] for r in sample]), full_matrices=True)[2].T


class BestScores:
    """The k best (score, id) of each query of one block, ties to the smaller id.

    ``least`` holds scores that k vectors are known to reach; lower ones are left out."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, turn: np.ndarray, k: int, least: np.ndarray | None = None):
        self.ids, self.rows, self.k = ids, rows, k
        self.lengths = np.linalg.norm(rows, axis=1)
        self.front = rows @ turn[:, :max(1, turn.shape[1] // 4)]
        self.rest = np.sqrt(np.maximum(self.lengths ** 2 - (self.front ** 2).sum(axis=1), 0))
        self.best = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
        self.least = np.full(len(ids), -np.inf) if least is None else least.copy()

    def see(self, ids: np.ndarray, rows: np.ndarray, longest: float, turn: np.ndarray) -> None:
        open_ = np.flatnonzero(self.lengths * longest * (1 + 1e-9) >= self.least)
        if not len(open_):
            return
        front = rows @ turn[:, :self.front.shape[1]]
        rest = np.sqrt(np.maximum((rows ** 2).sum(axis=1) - (front ** 2).sum(axis=1), 0))
        bound = self.front[open_] @ front.T + np.outer(self.rest[open_], rest)
        may = bound + np.abs(bound) * 1e-9 + 0.5 >= self.least[open_, None]  # scores are whole numbers
        for q, row in zip(open_, may):
            near = np.flatnonzero(row & (ids != self.ids[q]))
            if not len(near):
                continue
            scores = np.concatenate([self.best[q][0], rows[near] @ self.rows[q]])
            found = np.concatenate([self.best[q][1], ids[near]])
            top = np.lexsort((found, -scores))[:self.k]
            self.best[q] = scores[top], found[top]
            if len(top) == self.k:
                self.least[q] = max(self.least[q], scores[top[-1]])

    def shortest(self) -> float:
        """Vectors shorter than this are among the k best of no query."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return float(np.where(self.lengths > 0, self.least / self.lengths, -np.inf).min()) * (1 - 1e-8)

    def result(self, schema: T.StructType) -> pa.RecordBatch:
        sizes = [len(s) for s, _ in self.best]
        return to_batch([np.repeat(self.ids, sizes), np.concatenate([i for _, i in self.best]),
                         np.concatenate([s for s, _ in self.best]).astype(np.int64)], schema)


def largest_products(table: DataFrame, is_query: Column, scratch: ScratchTables, k: int = 5,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` largest integer inner products per query.

    Queries are the rows of ``table`` that ``is_query`` (over the column ``id``) selects;
    candidates are all rows but the query's own id, so rows that repeat an id are no
    candidates of each other. Ties go to the smaller id. Vectors with another length than
    most take no part. An empty table, or one without queries, gives an empty result.
    """
    vectors = equally_long(scratch.keep(usable_vectors(table, id_col, vector_col)), "v")
    turn = rotation(vectors)
    blocks = scratch.keep(packed(vectors, BLOCK))
    longest = blocks.orderBy(F.desc("longest"), "block").first()
    begun = T._parse_datatype_string("block long, ids binary, rows binary, least binary, shortest double")

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                best = BestScores(*unpacked(row), turn, k)
                best.see(*unpacked(longest), longest["longest"], turn)
                yield to_batch([[row["block"]], [row["ids"]], [row["rows"]], [best.least.tobytes()], [best.shortest()]], begun)

    queries = scratch.keep(scratch.keep(packed(vectors.where(is_query), QUERIES)).mapInArrow(begin, begun))
    # the stated query set against all rows: only numbers of blocks are paired, and only those within the bound
    pairs = blocks.select("block", F.col("longest").alias("reach")).join(
        queries.select(F.col("block").alias("query_block"), "shortest"), F.col("reach") >= F.col("shortest"))
    lanes = F.explode(F.sequence(F.lit(0), F.lit(STRIPES - 1)).cast("array<long>"))
    met = (queries.select(F.col("block").alias("query_block"), lanes.alias("lane"), F.lit(None).cast("double").alias("longest"), "ids", "rows", "least")
           .unionByName(pairs.join(blocks, "block").select(
               "query_block", F.pmod(F.xxhash64("block"), F.lit(STRIPES)).alias("lane"), "longest", "ids", "rows", F.lit(None).cast("binary").alias("least")))
           .repartition("query_block", "lane").sortWithinPartitions("query_block", "lane", F.col("least").isNull(), F.desc("longest")))
    schema = T._parse_datatype_string(f"query_id long, {id_col} long, score long")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for r in range(len(batch)):
                row = batch.slice(r, 1).to_pylist()[0]
                if row["least"] is None:
                    best.see(*unpacked(row), row["longest"], turn)
                    continue
                # the queries come before the vectors that they meet
                if best is not None:
                    yield best.result(schema)
                best = BestScores(*unpacked(row), turn, k, np.frombuffer(row["least"]))
        if best is not None:
            yield best.result(schema)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (met.mapInArrow(search, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest inner products for every 50th vector, over all vectors."""
    table = spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding")
    return largest_products(table, F.col("id") % 50 == 0, ScratchTables(spark, "vectors"))
