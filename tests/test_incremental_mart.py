"""The rental mart kept current in several runs, against one run and against the full model."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nightwatt.operators import energy, marts, rates
from nightwatt.plans import deletions
from nightwatt.plans.incremental_mart import ARRIVING, incremental_rental_mart, update_rental_mart
from nightwatt.plans.model import MonthlyModel
from nightwatt.sources.buckets import BucketedTable
from nightwatt.sources.store import TableStore
from nightwatt.sources.tables import read_source


def rows_of(df):
    return Counter(map(tuple, df.drop("equipment_key").collect()))


def arrived(spark, source, until):
    return {name: read_source(spark, source, name).where(F.col(time) < F.lit(until).cast("timestamp_ntz")) for name, time in ARRIVING.items()}


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_several_runs_equal_the_full_model(spark, small, store, scratch):
    model = MonthlyModel.from_sources(spark, small)
    for until in ("2019-01-01", "2024-06-01", "2026-01-01"):
        update_rental_mart(arrived(spark, small, until), model, store, 3)
    got = rows_of(incremental_rental_mart(spark, small, 3, store))
    synced = deletions.sync_connections_with_deletes(spark, small, TableStore(spark, tempfile.mkdtemp(dir=scratch)))
    active = rates.active_connections(synced.drop("modified_at"))
    info = rates.connection_info(active, model.raw_equipment, rates.current_rate(model.raw_rate_history, active))
    want = marts.rental_mart(energy.rental_monthly_kwh(info, model.rate_wattage, model.monthly_darkness, [3]), 3)
    assert got == rows_of(want) and sum(got.values()) > 300
    # without news nothing is written
    before = store.versions("rental_mart_kept/m03/mart")
    assert rows_of(incremental_rental_mart(spark, small, 3, store)) == got
    assert store.versions("rental_mart_kept/m03/mart") == before


def test_a_run_that_stopped_before_its_mart_is_repeated(spark, small, store, monkeypatch):
    model, whole = MonthlyModel.from_sources(spark, small), BucketedTable.merge
    update_rental_mart(arrived(spark, small, "2024-06-01"), model, store, 3)

    def stop_at_mart(self, *args, **kwargs):
        if self.name.endswith("/mart"):
            raise KeyboardInterrupt
        return whole(self, *args, **kwargs)
    monkeypatch.setattr(BucketedTable, "merge", stop_at_mart)
    with pytest.raises(KeyboardInterrupt):
        update_rental_mart(arrived(spark, small, "2026-01-01"), model, store, 3)
    monkeypatch.undo()
    got = rows_of(incremental_rental_mart(spark, small, 3, store))
    other = TableStore(spark, store.root + "-other")
    assert got == rows_of(incremental_rental_mart(spark, small, 3, other))
