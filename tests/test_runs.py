"""Stored runs: atomic replacement, refusal, resume, exports, backfill and incremental merges."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from nightwatt.plans import jobs, runs
from nightwatt.sources.store import TableStore
from nightwatt.sources.tables import read_source


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_interrupted_write_is_invisible_and_old_version_stays(spark, store):
    store.write(spark.range(5), "t", "v1")
    half = spark.range(100).withColumn("boom", F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception):
        store.write(half, "t", "v2")
    assert store.versions("t") == ["v1"]
    assert store.read("t").count() == 5
    store.write(spark.range(7), "t", "v3")
    assert store.read("t").count() == 7 and store.read("t", "v1").count() == 5


def test_writing_a_committed_version_is_a_no_op(spark, store):
    first = store.write(spark.range(3), "t", "v1")
    again = store.write(spark.range(10), "t", "v1")
    assert again.path == first.path and store.read("t").count() == 3


def test_refused_table_keeps_previous_content(spark, store, small, scratch):
    runs.ingest_billing(spark, small, store=store)
    before = store.versions("raw_equipment")
    dirty = os.path.join(scratch, "dirty-equipment")
    os.makedirs(dirty, exist_ok=True)
    con = duckdb.connect()
    for name in ("connection_master", "rate_history", "rate_wattage", "darkness_daily", "street_lights"):
        con.execute(f"COPY (SELECT * FROM '{small}/{name}.parquet') TO '{dirty}/{name}.parquet' (FORMAT parquet)")
    # made-up repeat: one lighting tag again in upper case, which the raw table must refuse
    con.execute(f"COPY (SELECT * FROM '{small}/equipment_master.parquet' UNION ALL "
                f"(SELECT upper(equipment), equipment_class FROM '{small}/equipment_master.parquet' "
                f"WHERE equipment LIKE 'zz%' LIMIT 1)) TO '{dirty}/equipment_master.parquet' (FORMAT parquet)")
    with pytest.raises(runs.LoadRefused):
        runs.ingest_billing(spark, dirty, store=store)
    assert store.versions("raw_equipment") == before
    assert len(store.versions("raw_connections")) == 2
    assert len(store.versions("raw_rate_history")) == 1


@pytest.mark.parametrize("stop_at", ["raw_connections", "raw_rate_history", "seed_street_lights", "rental_mart"])
def test_resume_reaches_the_uninterrupted_result(spark, scratch, small, stop_at):
    whole = TableStore(spark, tempfile.mkdtemp(prefix="whole-", dir=scratch))
    expected = runs.monthly_refresh_run(spark, small, 2, whole)
    part = TableStore(spark, tempfile.mkdtemp(prefix="part-", dir=scratch))

    class Stop(Exception):
        pass

    def stop(step):
        if step == stop_at:
            raise Stop(step)
    with pytest.raises(Stop):
        runs.monthly_refresh_run(spark, small, 2, part, "20260101T000000000000-test", on_step=stop)
    assert runs.unfinished_run(part, 2) == "20260101T000000000000-test"
    got = runs.resume_monthly_refresh(spark, small, 2, store=part).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)
    for table in ("rental_mart", "street_mart", "raw_connections"):
        a = whole.read(table).collect()
        b = part.read(table).collect()
        assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
        assert part.versions(table) == ["20260101T000000000000-test"]


def test_invalid_month_fails_before_writing(spark, store, small):
    with pytest.raises(ValueError):
        runs.monthly_refresh_run(spark, small, "13", store)
    assert store.documents() == {}


def test_gate_blocks_only_the_dependent_mart(spark, store, data_dir):
    odd = os.path.join(data_dir, "odd")
    with pytest.raises(runs.RefreshFailed) as failed:
        runs.monthly_refresh_run(spark, odd, 3, store)
    written = dict(failed.value.report)
    assert "street_mart" in written and "rental_mart" not in written
    assert not store.has("rental_mart") and store.has("street_mart")


def test_rebuild_reads_raw_tables_without_writing_them(spark, store, small):
    runs.ingest_billing(spark, small, store=store)
    raw = {t: store.versions(t) for t in runs.RAW_TABLES}
    got = {r["mart"]: (r["row_count"], r["null_kwh"]) for r in runs.rebuild_marts_from_raw(spark, small, 4, store).collect()}
    assert {t: store.versions(t) for t in runs.RAW_TABLES} == raw
    assert got["rental_mart"][0] == jobs.rental_mart(spark, small, 4).count()
    assert got["street_mart"][0] == jobs.street_mart(spark, small, 4).count()


def test_export_round_trip_keeps_awkward_text(spark, store):
    # made-up rows with commas, quotes, empty strings and blanks
    rows = [("L,1", '5"x', "", " a ", None, "x" * 50, "-3", "0")]
    cols = ["LocationID", "ConnectionDate", "DisConnectionDate", "EquipmentID", "Rate1", "EquipClass", "Wattage", "KWH"]
    mart = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    back = runs.export_importer_file(store, mart, "exports/t", "v1")
    assert [tuple(r) for r in back.collect()] == rows
    c = store.get("exports/t")
    text = open(c.path, encoding="utf-8").read()
    assert text.splitlines()[0] == ",".join(cols)
    assert '"L,1","5""x","", a ,,' in text


def test_backfill_months_can_be_read_alone(spark, store, small):
    summary = {(r["population"], r["month_num"]): r["rows"] for r in runs.backfill_all_months(spark, small, store).collect()}
    assert len(summary) == 24
    march = store.read("backfill/rental/m03")
    expected = jobs.rental_mart(spark, small, 3)
    assert march.columns == expected.columns
    assert sorted(map(tuple, march.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert summary[("street", 7)] == store.read("backfill/street/m07").count()


def test_incremental_merge_in_several_runs_equals_one_run(spark, scratch, small):
    source = read_source(spark, small, "connection_master")
    one = TableStore(spark, tempfile.mkdtemp(prefix="inc1-", dir=scratch))
    runs.incremental_ingest_run(spark, source, one)
    many = TableStore(spark, tempfile.mkdtemp(prefix="inc2-", dir=scratch))
    cuts = ["2018-01-01", "2021-06-01", "2024-01-01", "2030-01-01"]
    for cut in cuts:
        arrived = source.where(F.col("modified_at") < F.lit(cut).cast("timestamp_ntz"))
        runs.incremental_ingest_run(spark, arrived, many)
    version, rows = runs.incremental_ingest_run(spark, source, many)
    a = sorted(map(tuple, one.read(runs.INCREMENTAL_TABLE).collect()), key=str)
    b = sorted(map(tuple, many.read(runs.INCREMENTAL_TABLE).collect()), key=str)
    assert a == b and rows == len(a)
    keys = [(r[0].rstrip(" ").lower(), r[1].rstrip(" ").lower()) for r in a]
    assert len(keys) == len(set(keys))


def test_published_views_serve_other_sessions_and_follow_monthly_runs(spark, small, store):
    counts = {r["view_name"]: r["row_count"] for r in runs.publish_views(spark, small, store).collect()}
    other = spark.newSession()
    assert counts["rental_monthly_kwh"] == other.sql("SELECT count(*) FROM rental_monthly_kwh").first()[0]
    before = other.table("connection_info").inputFiles()
    runs.monthly_refresh(spark, small, 3, store)
    assert not set(before) & set(other.table("connection_info").inputFiles())
    assert other.table("connection_info").count() == counts["connection_info"]
    assert counts["stg_connections"] == jobs.ingest_connections(spark, small).count()
    assert len(counts) == 10


def test_backfill_month_without_rows_reads_as_empty(spark, store, scratch, small):
    # made-up profile that lacks July, so no asset has a July row
    folder = tempfile.mkdtemp(prefix="no-july-", dir=scratch)
    con = duckdb.connect()
    for name in ("connection_master", "equipment_master", "rate_history", "rate_wattage", "street_lights"):
        con.execute(f"COPY (SELECT * FROM '{small}/{name}.parquet') TO '{folder}/{name}.parquet' (FORMAT parquet)")
    con.execute(f"COPY (SELECT * FROM '{small}/darkness_daily.parquet' WHERE month_num <> 7) "
                f"TO '{folder}/darkness_daily.parquet' (FORMAT parquet)")
    summary = {(r["population"], r["month_num"]): r["rows"] for r in runs.backfill_all_months(spark, folder, store).collect()}
    assert summary[("rental", 7)] == 0 and summary[("street", 7)] == 0
    july = store.read("backfill/street/m07")
    assert july.count() == 0 and july.columns == jobs.street_mart(spark, small, 7).columns
    assert store.read("backfill/street/m08").count() == summary[("street", 8)]


def test_incremental_merge_matches_brute_force_on_awkward_rows(spark, store):
    import datetime as dt
    from decimal import Decimal
    t = dt.datetime
    # made-up connection versions: exact repeats, keys differing in case and trailing
    # blanks, a tie on modified_at broken by the later connection date (NULL lowest),
    # and a non-lighting tag that the scope drops
    rows = [
        ("L1", "zz1", dt.date(2020, 1, 1), None, "Active", Decimal("1.000"), t(2020, 1, 1)),
        ("L1", "zz1", dt.date(2020, 1, 1), None, "Active", Decimal("1.000"), t(2020, 1, 1)),
        ("l1 ", "ZZ1", dt.date(2021, 1, 1), None, "Disconnected", Decimal("2.500"), t(2021, 1, 1)),
        ("L2", "zz2", None, None, "Active", Decimal("3.000"), t(2022, 1, 1)),
        ("L2", "zz2", dt.date(2019, 5, 1), None, "Inactive", Decimal("4.000"), t(2022, 1, 1)),
        ("L3", "zz3", dt.date(2018, 1, 1), None, "Active", None, t(2018, 1, 1)),
        ("L4", "mt4", dt.date(2018, 1, 1), None, "Active", Decimal("1.000"), t(2023, 1, 1)),
    ]
    schema = ("location string, equipment string, connection_date date, disconnection_date date, "
              "connection_status string, consumption decimal(12,3), modified_at timestamp_ntz")
    source = spark.createDataFrame(rows, schema)
    for cut in (t(2020, 6, 1), t(2021, 6, 1), t(2030, 1, 1)):
        runs.incremental_ingest_run(spark, source.where(F.col("modified_at") < F.lit(cut)), store)
    got = {(r["location_id"].rstrip(" ").lower(), r["equipment_id"].rstrip(" ").lower()): r
           for r in store.read(runs.INCREMENTAL_TABLE).collect()}
    best = {}
    for r in rows:
        if not r[1].lower().startswith("zz"):
            continue
        key = (r[0].rstrip(" ").lower(), r[1].rstrip(" ").lower())
        rank = (r[6], r[2] is not None, r[2] or dt.date.min)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    assert set(got) == set(best)
    for key, (_, r) in best.items():
        g = got[key]
        assert (g["location_id"], g["equipment_id"], g["connection_status"], g["modified_at"]) == (r[0], r[1], r[4], r[6])
        assert g["fixed_mult"] == (None if r[5] is None else int(r[5]))


def test_checks_of_a_stored_run_equal_those_of_its_extracts(spark, store, small):
    run = runs.monthly_refresh_run(spark, small, 3, store, "run-a")
    assert len(run) == 8
    before = {t: store.versions(t) for t in runs.RAW_TABLES + runs.MART_TABLES}
    again = sorted(map(tuple, runs.check_stored_run(spark, "/no/such/folder", 3, store).collect()))
    assert again == sorted(map(tuple, jobs.quality_gate(spark, small, month=3).collect()))
    alone = runs.check_stored_run(spark, "/no/such/folder", 3, store, tables=["raw_equipment"]).collect()
    assert [r.check_id for r in alone] == [3, 4]
    assert before == {t: store.versions(t) for t in runs.RAW_TABLES + runs.MART_TABLES}
    with pytest.raises(LookupError):
        runs.check_stored_run(spark, small, 4, store)


def test_checks_of_a_stored_run_name_what_is_missing(spark, store, data_dir):
    with pytest.raises(runs.RefreshFailed):
        runs.monthly_refresh_run(spark, os.path.join(data_dir, "odd"), 3, store)
    found = {r.check_id: (r.failures, r.status) for r in runs.check_stored_run(spark, "", 3, store).collect()}
    assert len(found) == 9
    assert found[8] == (None, "missing") and found[9][1] != "missing"
    assert found[6][0] > 0 and found[6][1] == "fail"
