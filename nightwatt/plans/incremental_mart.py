"""The rental mart kept current from changed connections, deletions and new rates.

Three tables are stored, all in buckets of equipment: the latest version and deletion of each
connection, the highest rate recorded at each location and equipment, and the mart's rows. A
run merges what is new into the first two and then builds the rows of the equipment it
touched anew; the rate of an equipment depends on its connections at all locations, so a
change at one of them can change its rows at the others. Rows of other equipment stay as
they are stored.

The progress in the inputs is committed with the mart, last. A run that stopped before is
repeated from the old progress, and merging the same rows again changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatt.functions.text import loose_key
from nightwatt.operators import energy, marts, rates
from nightwatt.plans.deletions import existing_connections, merge_versions, news
from nightwatt.plans.model import MonthlyModel
from nightwatt.plans.runs import default_store
from nightwatt.session import new_run_id
from nightwatt.sources import billing
from nightwatt.sources.buckets import BucketedTable
from nightwatt.sources.scratch import ScratchTables
from nightwatt.sources.store import TableStore
from nightwatt.sources.tables import read_source

log = logging.getLogger(__name__)

#: The inputs that arrive over time, and the column that orders their rows.
ARRIVING = {"connection_master": "modified_at", "connection_deletions": "deleted_at", "rate_history": "modified_at"}


def highest_rates(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """(location_key, equipment_key, top): the highest (sequence, code) recorded at each pair."""
    rows = changes if current is None else changes.unionByName(current)
    return rows.groupBy("location_key", "equipment_key").agg(F.max("top").alias("top"))


def mart_rows(connections: DataFrame, tops: DataFrame, model: MonthlyModel, month: int) -> DataFrame:
    """The mart's rows, with their ``equipment_key``, of the active ones among ``connections``."""
    active = rates.active_connections(existing_connections(connections))
    pairs = active.select(loose_key("location_id").alias("location_key"), loose_key("equipment_id").alias("equipment_key"))
    current = (tops.join(pairs, ["location_key", "equipment_key"], "left_semi")
               .groupBy("equipment_key").agg(F.max("top").alias("top")).select("equipment_key", "top.rate1"))
    info = rates.connection_info(active, model.raw_equipment, current)
    tall = energy.rental_monthly_kwh(info, model.rate_wattage, model.monthly_darkness, [month])
    return marts.rental_mart(tall, month).withColumn("equipment_key", loose_key("EquipmentID"))


def update_rental_mart(inputs: dict[str, DataFrame], model: MonthlyModel, store: TableStore, month: int) -> str:
    """Bring the stored mart of ``month`` up to date with ``inputs``, the tables of ``ARRIVING``
    as far as they have arrived; returns the stored table's name."""
    folder = f"rental_mart_kept/m{month:02d}"
    key = [F.col("equipment_key")]
    connections, tops, mart = (BucketedTable(store, f"{folder}/{name}", key) for name in ("connections", "rates", "mart"))
    last = store.get(mart.name)
    seen = last.extra["read_until"] if last else {}
    unread, until = {}, {}
    for name, time in ARRIVING.items():
        rows = inputs[name]
        unread[name] = rows.where(F.col(time) > F.lit(seen[name]).cast("timestamp_ntz")) if seen.get(name) else rows
        until[name] = unread[name].agg(F.max(time).cast("string")).first()[0] or seen.get(name)
    if last and until == seen:
        return mart.name

    scratch, run = ScratchTables(store.spark, "rental-mart"), new_run_id()
    changed = scratch.keep(news(billing.ingest_connections(unread["connection_master"], keep_modified_at=True), unread["connection_deletions"]))
    written = scratch.keep(billing.ingest_rate_history(unread["rate_history"]).select(
        loose_key("location_id").alias("location_key"), loose_key("equipment_id").alias("equipment_key"),
        F.struct("connect_seq", "rate1").alias("top")))
    connections.merge(changed, merge_versions, run)
    tops.merge(written, highest_rates, run)
    touched = scratch.keep(changed.select("equipment_key").unionAll(written.select("equipment_key")).distinct())

    def rebuilt(current: DataFrame | None, touched: DataFrame) -> DataFrame:
        own = [table.beside(touched).join(touched, "equipment_key", "left_semi") for table in (connections, tops)]
        rows = mart_rows(*own, model, month)
        return rows if current is None else rows.unionByName(current.join(touched, "equipment_key", "left_anti"))

    mart.merge(touched, rebuilt, run, notes=lambda _: {"read_until": until})
    scratch.discard()
    missing = store.read(mart.name).where("KWH IS NULL").count()
    if missing:
        log.warning("rental mart month %s: %s row(s) with NULL kWh", month, missing)
    return mart.name


def incremental_rental_mart(spark: SparkSession, source_dir: str, month=3, store: TableStore | None = None) -> DataFrame:
    """Update the kept rental mart of a month from what arrived since the last run; the mart."""
    store = default_store(spark, source_dir, store)
    inputs = {name: read_source(spark, source_dir, name) for name in ARRIVING}
    table = update_rental_mart(inputs, MonthlyModel.from_sources(spark, source_dir), store, marts.resolve_report_month(month))
    return store.read(table).drop("equipment_key")
