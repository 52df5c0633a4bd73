"""Candidate search and exact scores where simple bounds fail, on made-up rows."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from nightwatt.llm import neardup, vectors
from nightwatt.sources.scratch import ScratchTables


def test_copies_in_many_partitions_meet_their_original(spark, scratch):
    # signatures of one original and of copies that are alike to it but less so to each other
    rng = np.random.default_rng(1)
    copies, others = 12_000, 3_000
    original, bits = rng.integers(0, 65536, neardup.POSITIONS), rng.integers(0, 2, neardup.BINS)
    rows = rng.integers(0, 65536, (copies + others, neardup.POSITIONS))
    fine = rng.integers(0, 2, (copies + others, neardup.BINS))
    rows[:copies] = np.where(rng.random((copies, neardup.POSITIONS)) < 0.86, original, rows[:copies])
    fine[:copies] = np.where(rng.random((copies, neardup.BINS)) < 0.86, bits, fine[:copies])
    at = 7_000
    rows[at], fine[at] = original, bits
    rows[:40] = original  # these have the original's signature by chance
    table = pa.table({"id": np.arange(len(rows)), "n": np.full(len(rows), 100),
                      "signature": pa.array([r.astype(np.uint16).tobytes() for r in rows], pa.binary()),
                      "fine": pa.array([np.packbits(r.astype(bool)).tobytes() for r in fine], pa.binary())})
    pq.write_table(table, f"{scratch}/signed.parquet")
    found = neardup.candidate_links(spark.read.parquet(f"{scratch}/signed.parquet"), 0.65, 85, ScratchTables(spark, "t"))
    links = {(r.a, r.b) for r in found.collect()}
    met = {a + b - at for a, b in links if at in (a, b)}
    assert len(met) >= 0.99 * (copies - 1) and max(met) < copies


def test_texts_without_links_are_dropped_before_the_shuffle(spark, capsys):
    # made-up texts, every tenth of them linked, with more ids than a join would broadcast
    texts = spark.range(20_000).selectExpr("id", "concat('text ', id) AS text")
    texts = texts.unionByName(texts.where("id < 100")).unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS id, 'none' AS text"))
    ends = spark.range(0, 20_000, 10)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = neardup.linked_texts(texts, ends)
        found.explain()
        plan = capsys.readouterr().out
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(tuple, rows)) == [(i, f"text {i}") for i in range(0, 20_000, 10)]
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning(id") < plan.index("BroadcastHashJoin")
    kept = {r.id for r in neardup.with_likely_key(texts, ends).collect()}
    assert kept >= set(range(0, 20_000, 10)) and len(kept) < 4_000


def test_negative_scores_and_mixed_lengths(spark):
    rng = np.random.default_rng(2)
    # all products are negative and large, many are tied
    rows = [(0, [-9.0] * 8)] + [(i, [float(x) for x in rng.choice([8.0, 9.0], 8)]) for i in range(1, 200)]
    table = spark.createDataFrame(rows + [(900, [1.0] * 5), (901, [])], "vec_id long, embedding array<double>")
    got = vectors.largest_products(table, F.col("id") == 0, ScratchTables(spark, "t")).orderBy("rank").collect()
    score = lambda v: int(sum(256 * a * 256 * b for a, b in zip(rows[0][1], v)))
    want = sorted(((-score(v), i) for i, v in rows[1:]))[:5]
    assert [(-r.score, r.vec_id) for r in got] == want
