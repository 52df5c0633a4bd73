"""Rate-history streams: many arrival batches, late rows, stops and restarts."""

import os
import tempfile

import duckdb
import pytest


from nightwatt.plans import jobs
from nightwatt.sources.store import TableStore
from nightwatt.streaming import rate_stream


@pytest.fixture(scope="module")
def arrivals(data_dir, scratch):
    """The sf0.001 rate history split into files that arrive newest first (late rows)."""
    src = os.path.join(data_dir, "sf0.001", "rate_history.parquet")
    folder = tempfile.mkdtemp(prefix="arrivals-", dir=scratch)
    con = duckdb.connect()
    edges = ["2027-01-01", "2024-01-01", "2021-01-01", "2018-01-01", "2000-01-01"]
    for i in range(len(edges) - 1):
        hi, lo = edges[i], edges[i + 1]
        con.execute(f"COPY (SELECT * FROM '{src}' WHERE modified_at < TIMESTAMP '{hi}' AND modified_at >= TIMESTAMP '{lo}') "
                    f"TO '{folder}/part{i}.parquet' (FORMAT parquet)")
    return folder


def _land(arrivals, upto, dest):
    """Make the first ``upto`` arrival files visible in the landing folder."""
    for i in range(upto):
        name = f"part{i}.parquet"
        target = os.path.join(dest, name)
        if not os.path.exists(target):
            with open(os.path.join(arrivals, name), "rb") as a, open(target, "wb") as b:
                b.write(a.read())


def test_ingest_is_exactly_once_across_restarts(spark, data_dir, arrivals, scratch):
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    sink = tempfile.mkdtemp(prefix="sink-", dir=scratch) + "/raw"
    ck = rate_stream.checkpoint_for(spark, sink)
    for upto in (1, 1, 3, 4, 4):
        _land(arrivals, upto, landing)
        rate_stream.ingest_rate_history_stream(
            rate_stream.rate_history_stream(spark, landing, max_files_per_trigger=1), sink, ck)
    got = sorted(map(tuple, spark.read.parquet(sink).collect()), key=str)
    want = sorted(map(tuple, jobs.ingest_rate_history(spark, os.path.join(data_dir, "sf0.001")).collect()), key=str)
    assert got == want


def test_current_rate_stream_matches_batch(spark, data_dir, arrivals, scratch):
    small = os.path.join(data_dir, "sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    store = TableStore(spark, tempfile.mkdtemp(prefix="cr-", dir=scratch))
    ck = rate_stream.checkpoint_for(spark, store.root + "/cr")
    active = jobs.active_connections(spark, small)
    for upto in (2, 3, 4):
        _land(arrivals, upto, landing)
        rate_stream.maintain_current_rate(rate_stream.rate_history_stream(spark, landing, max_files_per_trigger=1),
                                          active, store, ck)
    got = sorted(map(tuple, rate_stream.stored_current_rate(store).collect()), key=str)
    want = sorted(map(tuple, jobs.current_rate(spark, small).collect()), key=str)
    assert got == want



def test_activity_counts_late_rows_in_their_month(spark, data_dir, arrivals, scratch):
    small = os.path.join(data_dir, "sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    store = TableStore(spark, tempfile.mkdtemp(prefix="act-", dir=scratch))
    ck = rate_stream.checkpoint_for(spark, store.root + "/act")
    rw = jobs.load_rate_wattage_seed(spark, small)
    for upto in (1, 4):
        _land(arrivals, upto, landing)
        rate_stream.count_rate_activity(rate_stream.rate_history_stream(spark, landing), rw, store, ck)
    got = {(r[0], r[1]): r[2] for r in store.read(rate_stream.ACTIVITY_TABLE).collect()}
    want = {(r[0], r[1]): r[2] for r in rate_stream.rate_activity_by_month(spark, small).collect()}
    assert got == want and sum(got.values()) > 0
