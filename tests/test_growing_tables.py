"""Tables changed bucket by bucket, and tables that grow by small appends."""

import random

from pyspark.sql import functions as F

from nightwatt.sources.appends import append
from nightwatt.sources.buckets import BucketedTable


def latest(current, changes):
    rows = changes if current is None else current.unionByName(changes)
    return rows.groupBy("id").agg(F.max_by("value", "at").alias("value"), F.max("at").alias("at"))


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def changes(spark, rows):
    return spark.createDataFrame(rows, "id int, value string, at int")


def test_merge_leaves_untouched_buckets_as_they_were(spark, store):
    table = BucketedTable(store, "t", [F.col("id")])
    first = table.merge(changes(spark, [(i, "a", 1) for i in range(400)]), latest, "v1")
    second = table.merge(changes(spark, [(7, "b", 2), (900, "new", 2)]), latest, "v2")
    moved = [b for b in first.parts if second.parts[b] != first.parts[b]]
    assert len(first.parts) == 16 and 1 <= len(moved) <= 2
    assert rows_of(store.read("t").select("id", "value")) == sorted(
        [(i, "b" if i == 7 else "a") for i in range(400)] + [(900, "new")])
    assert second.rows == 401 and store.read("t", "v1").count() == 400
    assert table.merge(changes(spark, [(7, "c", 3)]), latest, "v2") == second


def test_random_merges_equal_one_merge_while_buckets_multiply(spark, store):
    rng = random.Random(5)
    rows = [(rng.randrange(300), f"v{i}", i) for i in range(600)]
    table = BucketedTable(store, "t", [F.col("id")], bucket_rows=4)
    table.merge(changes(spark, rows[:3]), latest, "v0")
    assert store.get("t").extra["buckets"] == 16
    for n, (a, b) in enumerate([(3, 40), (40, 41), (41, 500), (500, 600)]):
        table.merge(changes(spark, rows[a:b]), latest, f"v{n + 1}")
    assert store.get("t").extra["buckets"] > 16
    assert rows_of(store.read("t")) == rows_of(latest(None, changes(spark, rows)))


def test_a_merge_may_remove_all_rows(spark, store):
    table = BucketedTable(store, "t", [F.col("id")])
    table.merge(changes(spark, [(1, "a", 1)]), latest, "v1")
    table.merge(changes(spark, [(1, "a", 1)]), lambda current, news: current.where("false"), "v2")
    assert store.read("t").count() == 0 and store.read("t").columns == ["id", "value", "at"]


def test_many_appends_are_read_from_few_parts(spark, store):
    held = None
    for i in range(30):
        commit = append(store, changes(spark, [(i % 7, f"v{i}", i)]), "t", lambda rows: latest(None, rows).select("id", "value", "at"), fan=3)
        assert len(commit.parts) <= 2 * 4
        if i == 7:
            held = store.read("t")
    assert rows_of(latest(None, store.read("t"))) == sorted((i % 7, f"v{i}", i) for i in range(23, 30))
    # a reader that resolved the table earlier still finds all its files
    assert rows_of(latest(None, held)) == sorted((i % 7, f"v{i}", i) for i in range(1, 8))


def test_the_later_of_two_quick_commits_is_current(spark, store):
    for version in ("z", "a", "m"):
        store.commit("t", version, f"/{version}", 0)
    assert store.versions("t") == ["z", "a", "m"] and store.get("t").version == "m"
