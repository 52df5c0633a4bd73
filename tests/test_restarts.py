"""Stored tables on a default warehouse, and jobs that stop at the worst moment."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from nightwatt.operators.graph import connected_components
from nightwatt.operators.profile import darkness_profile_check
from nightwatt.plans import jobs, runs
from nightwatt.sources.scratch import ScratchTables
from nightwatt.sources.store import TableStore
from nightwatt.streaming import rate_stream


@pytest.fixture
def store(spark, scratch):
    return TableStore(spark, "file:" + tempfile.mkdtemp(prefix="restart-", dir=scratch))


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_store_on_a_file_uri(spark, store):
    store.write(spark.range(3), "t", "a")
    assert store.read("t").count() == 3 and os.path.isdir(store.root.removeprefix("file:") + "/t")


def test_last_commit_is_current_whatever_its_name(spark, store):
    store.write(spark.range(1), "t", "z")
    store.write(spark.range(2), "t", "a")
    assert store.read("t").count() == 2


def test_stream_batch_replayed_after_its_table_commit(spark, small, store):
    """The table holds the batch, the stream's own log does not: a new checkpoint over an
    existing table is that state for the first batch."""
    active = jobs.active_connections(spark, small)
    want = sorted(map(tuple, jobs.current_rate(spark, small).collect()), key=str)
    for attempt in ("first", "second"):
        rate_stream.maintain_current_rate(rate_stream._source_stream(spark, small), active, store,
                                          rate_stream.checkpoint_for(spark, store.root + attempt))
        assert sorted(map(tuple, rate_stream.stored_current_rate(store).collect()), key=str) == want


def test_refused_billing_table_blocks_the_rental_mart_only(spark, small, store, scratch):
    # made-up repeat: one lighting tag again in upper case
    folder = tempfile.mkdtemp(prefix="refused-", dir=scratch)
    for name in ("connection_master", "rate_history", "rate_wattage", "darkness_daily", "street_lights", "equipment_master"):
        df = spark.read.parquet(f"{small}/{name}.parquet")
        if name == "equipment_master":
            one = df.where(F.col("equipment").startswith("zz")).limit(1)
            df = df.unionByName(one.withColumn("equipment", F.upper("equipment")))
        df.write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(runs.RefreshFailed) as failed:
        runs.monthly_refresh(spark, folder, 3, store)
    written = dict(failed.value.report)
    assert "street_mart" in written and "rental_mart" not in written and "raw_equipment" not in written


def test_export_has_one_header_line(spark, store):
    mart = spark.createDataFrame([("a,b", None), ("x\ny", ""), ('q"', " z ")], "A string, B string").repartition(3)
    back = runs.export_importer_file(store, mart, "exports/t", "v")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, mart.collect()), key=str)
    file = store.get("exports/t").path.removeprefix("file:")
    whole = open(file, newline="").read()
    assert whole.startswith("A,B\n") and whole.count("A,B\n") == 1 and len(whole.splitlines()) == 5
    assert [f for f in os.listdir(os.path.dirname(file)) if not f.startswith(".")] == [os.path.basename(file)]


def test_later_connection_date_wins_a_tie(spark):
    at = datetime.datetime(2024, 1, 1)
    rows = [("l", "ZZ1", datetime.date(2020, 1, 1), at), ("l", "zz1", datetime.date(2010, 1, 1), at)]
    df = spark.createDataFrame(rows, "location_id string, equipment_id string, connection_date date, modified_at timestamp_ntz")
    assert [r["equipment_id"] for r in runs.merge_connections(None, df).collect()] == ["ZZ1"]


def test_profile_without_july(spark, small):
    rows = {r["month_num"]: r for r in darkness_profile_check(jobs.load_darkness_seed(spark, small).where("month_num != 7")).collect()}
    assert len(rows) == 12 and rows[7]["days"] == 0 and not rows[7]["ok"] and rows[6]["ok"]


def test_long_chain_needs_few_rounds(spark):
    scratch = ScratchTables(spark, "chain")
    found = connected_components(spark.range(1000).selectExpr("id AS x", "id + 1 AS y"), scratch)
    assert found.where("component = 0").count() == 1001 and len(scratch.paths) <= 41
