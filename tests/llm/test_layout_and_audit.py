"""Shards, whitened embeddings and the comparison of sources, on made-up rows."""

from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from nightwatt.llm import divergence, shards, whitening
from nightwatt.sources.scratch import ScratchTables


@pytest.fixture
def scratch_tables(spark):
    return ScratchTables(spark, "tests")


# shards ------------------------------------------------------------------------------------
def test_shards_hold_equal_bytes_and_keep_groups(spark, scratch_tables):
    rng = np.random.default_rng(4)
    # a third of all rows has one source and language; every tenth text occurs three times
    rows = [(i, f"text {i - i % 3 if i % 10 == 0 else i}", None if i % 50 == 7 else "hot" if i % 3 == 0 else f"s{i % 13}",
             "en" if i % 3 == 0 else f"l{i % 4}", float(rng.exponential(50)), int(rng.integers(1, 90)), "mine", -1) for i in range(3000)]
    rows += [(5000 + i, "the same text", f"s{i % 5}", "en", 1.0, 20, "mine", -1) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, length double, size int, law string, slot int")
    total = sum(r[5] for r in rows)
    got = shards.shard_documents(table, -(-total // 6), scratch_tables).collect()
    assert Counter((r.doc_id, r.text, r.law) for r in got) == Counter((r[0], r[1], r[6]) for r in rows)
    held = Counter()
    for r in got:
        held[r.shard] += r["size"]
    assert set(held) == set(range(6)) and max(held.values()) - min(held.values()) <= 200
    for s in range(6):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    homes = {}
    for r in got:
        homes.setdefault(r.text, set()).add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 5  # at most one group on each border


def test_shards_of_odd_tables(spark, scratch_tables):
    schema = "doc_id long, text string, source string, lang string, length double, size long"
    assert shards.shard_documents(spark.createDataFrame([], schema), 10, scratch_tables).count() == 0
    rows = [(1, None, None, None, None, None), (1, None, None, None, None, None), (2, "", "", "", float("nan"), 0), (3, "x" * 999, "a", "b", 9.0, 999)]
    got = shards.shard_documents(spark.createDataFrame(rows, schema), 100, scratch_tables).collect()
    assert Counter(r.doc_id for r in got) == {1: 2, 2: 1, 3: 1} and all(0 <= r.shard < 10 for r in got)


# whitening ---------------------------------------------------------------------------------
@pytest.mark.parametrize("matrix", [
    np.array([[4.0]]), np.diag([3.0, 3.0, 3.0, 1.0]), np.ones((6, 6)), np.diag([5.0] * 9 + [1.0] * 20),
    *[(lambda m: m @ m.T)(np.random.default_rng(n).normal(size=(n, n + 2))) for n in (2, 3, 17, 60)]])
def test_leading_components_match_a_full_decomposition(matrix):
    values, vectors = whitening.leading_components(matrix, 8)
    want = np.linalg.eigvalsh(matrix)[::-1][:8]
    want = want[want > 1e-9]
    assert len(values) == len(want) and np.allclose(values, want, rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * want[0])


def test_whitened_embeddings_match_numpy(spark, scratch):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(400, 12)) * np.arange(1, 13) + 5).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [1.0] * 11 + [float("inf")], [1.0] * 5]
    rows = [(i, v, "mine") for i, v in enumerate(vectors + vectors[:3] + odd)]
    folder = f"{scratch}/whitening"
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").write.parquet(f"{folder}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, folder).toPandas()
    x = np.floor(1024 * np.array(vectors + vectors[:3], dtype=float)).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    assert got.groupby("vec_id").size().to_dict() == dict.fromkeys(range(n), 8)
    assert (got.groupby("vec_id").deviation.first() == ((n * x - sums) ** 2).sum(axis=1)).all() and (got.n == n).all()
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(table.T @ table / n - np.eye(8)).max() < 1e-10 and got.identity_error.max() < 1e-10
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(got.groupby("component").explained.first(), values[:8] / values.sum())


def test_deviation_beyond_a_long_is_null(spark):
    table = spark.createDataFrame([([3],), ([2_000_000_000],)], "x array<long>")
    got = [r[0] for r in table.select(whitening.exact_deviation("x", 2, np.array([5]))).collect()]
    assert got == [1, None]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(i, [2.0, 3.0]) for i in range(4)]])
def test_nothing_to_whiten(spark, scratch, rows):
    folder = f"{scratch}/nothing-{len(rows)}"
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, folder).count() == 0


# divergence --------------------------------------------------------------------------------
def test_divergence_matches_sql(spark, scratch_tables):
    rng = np.random.default_rng(6)
    words = ["Straße", "naïve", "don't", "x1y", "ÉTÉ", "été", "été_été", "東京", "a\x7fb", "K", "the", "THE", *[f"w{chr(97 + i)}" for i in range(26)]]
    rows = [(i, " ".join(rng.choice(words, rng.integers(0, 40))), ["en", "fr", None, ""][rng.integers(4)], [None, "a", "b", "Ä", "z"][rng.integers(5)], 1)
            for i in range(300)]
    rows += [(900, None, "en", "a", 1), (901, "only here", "xx", "a", 1), (902, "", "xx", "b", 1), (903, "long " * 20000, "en", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, value int")
    got = sorted(map(tuple, divergence.compare_sources(docs, scratch_tables).collect()))
    con = duckdb.connect()
    documents = docs.toPandas()
    con.register("documents", documents)
    assert got == sorted(con.execute(divergence.source_divergence_sql()).fetchall())
    assert ("xx", "a", "pair", "b", 0, 1) in got


def test_equal_words_are_cut_in_byte_order(spark, scratch_tables):
    # 300 words that all occur as often: the first 20 by their bytes are kept
    words = [f"{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    rows = [(i, " ".join(words), "en", "a") for i in range(3)] + [(9, "other other", "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = divergence.compare_sources(docs, scratch_tables, min_docs=1, top=20).where("part = 'term' AND source = 'a'").orderBy("rank").collect()
    assert [r["item"] for r in got] == sorted(words)[:20] and [r["rank"] for r in got] == list(range(1, 21))


def test_no_documents_to_compare(spark, scratch_tables):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.compare_sources(docs, scratch_tables).count() == 0


def test_pairs_in_small_steps_equal_pairs_at_once():
    rng = np.random.default_rng(0)
    terms = np.sort(rng.integers(0, 30, 200))
    source, share, rest = rng.integers(0, 6, 200), rng.integers(50, 99, 200), rng.integers(1, 50, 200)

    def total(pairs):
        found = Counter()
        for a, b, value in divergence.shared_gains(terms, source, share, rest, pairs):
            for key in zip(a.tolist(), b.tolist(), value.tolist()):
                found[key[:2]] += key[2]
        return found
    assert total(1) == total(1 << 20)
