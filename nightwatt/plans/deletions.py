"""Raw connections kept current from changed rows and the billing system's deletion log.

The stored table holds, for each location and equipment, the latest version of the
connection and the latest deletion, whichever of the two are known. Both are maxima, so
runs may be repeated and changes and deletions may arrive in any order: a deletion waits
for an older version that comes late. The connections that still exist are read from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatt.functions.text import cut, is_lighting_tag, loose_key
from nightwatt.plans.runs import default_store, ordered_version
from nightwatt.session import new_run_id
from nightwatt.sources import billing
from nightwatt.sources.buckets import BucketedTable
from nightwatt.sources.store import TableStore
from nightwatt.sources.tables import read_source

SYNCED_TABLE = "raw_connections_synced"


def unread_rows(rows: DataFrame, mark: str, seen: dict | None) -> tuple[DataFrame, dict]:
    """The rows to read since the progress ``seen``, and the new progress.

    ``mark`` is a column that grows with time. Usually the rows above the last mark are
    new. If the rows up to it are no longer those read before (their number or the
    combined hash differs), some arrived late, and all rows are returned.
    """
    known = F.lit(False) if seen is None or seen["mark"] is None else ~F.coalesce(
        F.col(mark) > F.lit(seen["mark"]).cast(rows.schema[mark].dataType), F.lit(False))
    row_hash = F.xxhash64(*rows.columns)
    now = rows.agg(F.max(mark).cast("string").alias("mark"), F.count(F.lit(1)).alias("rows"),
                   F.bit_xor(row_hash).alias("hash"), F.count_if(known).alias("known_rows"),
                   F.bit_xor(F.when(known, row_hash)).alias("known_hash")).first()
    progress = {"mark": now["mark"], "rows": now["rows"], "hash": now["hash"]}
    as_before = seen is not None and (now["known_rows"], now["known_hash"]) == (seen["rows"], seen["hash"])
    return (rows.where(~known) if as_before else rows), progress


def news(changes: DataFrame, deletions: DataFrame) -> DataFrame:
    """Conformed connections and logged deletions as rows (location_key, equipment_key,
    version, deleted_at). Deletions without a location or equipment match nothing and are
    left out."""
    keys = [loose_key("location_id").alias("location_key"), loose_key("equipment_id").alias("equipment_key")]
    versions = changes.select(*keys, ordered_version(changes.columns).alias("version"))
    deleted = (deletions.where(is_lighting_tag("equipment") & F.col("location").isNotNull())
               .select(cut("location", 32).alias("location_id"), cut("equipment", 32).alias("equipment_id"), "deleted_at")
               .select(*keys, "deleted_at"))
    return versions.unionByName(deleted, allowMissingColumns=True)


def merge_versions(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The latest version and the latest deletion of each connection, by one aggregate with
    a map-side step."""
    rows = changes if current is None else changes.unionByName(current)
    return rows.groupBy("location_key", "equipment_key").agg(
        F.max("version").alias("version"), F.max("deleted_at").alias("deleted_at"))


def existing_connections(merged: DataFrame) -> DataFrame:
    """The connections not deleted since their latest version."""
    gone = F.coalesce(F.col("deleted_at") >= F.col("version.modified_at"), F.lit(False))
    return merged.where(F.col("version").isNotNull() & ~gone).select(*[
        f"version.{c}" for c in ("location_id", "equipment_id", "connection_date", "disconnection_date",
                                 "connection_status", "fixed_mult", "modified_at")])


def sync_run(connection_master: DataFrame, connection_deletions: DataFrame, store: TableStore,
             run_id: str | None = None) -> str:
    """Bring the stored table up to date; returns its version.

    Only buckets with a changed or deleted connection are read and written. The table and the progress in both inputs are committed together, so a run that
    stopped before is simply repeated. Without news in either input nothing is written.
    """
    last = store.get(SYNCED_TABLE)
    seen = last.extra if last else {}
    changes, changes_read = unread_rows(connection_master, "modified_at", seen.get("changes"))
    deletions, deletions_read = unread_rows(connection_deletions, "deletion_id", seen.get("deletions"))
    if last and (changes_read, deletions_read) == (seen["changes"], seen["deletions"]):
        return last.version
    table = BucketedTable(store, SYNCED_TABLE, [F.col("location_key"), F.col("equipment_key")])
    return table.merge(news(billing.ingest_connections(changes, keep_modified_at=True), deletions), merge_versions,
                       run_id or new_run_id(), notes=lambda _: {"changes": changes_read, "deletions": deletions_read}).version


def sync_connections_with_deletes(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Follow changed and deleted connections; returns the ones that exist, in their latest version."""
    store = default_store(spark, source_dir, store)
    version = sync_run(read_source(spark, source_dir, "connection_master"),
                       read_source(spark, source_dir, "connection_deletions"), store)
    return existing_connections(store.read(SYNCED_TABLE, version))
