"""Stored runs: ingest, the monthly refresh and its resume, marts, exports, backfill, views.

Every job here writes through a ``TableStore`` (see ``nightwatt.sources.store``), so each
table is replaced atomically and a reader never sees a partial or empty table. A run
has an id that starts with its UTC start time; the raw tables, seeds and marts it writes
all carry that id as their version, and the marts are built from the raw tables of the
same version, never from tables of another run. Rerunning with the id of a run that
stopped part-way skips every table already committed and finishes the rest.

The job functions take ``(spark, source_dir)`` and store under the session's warehouse
root (``nightwatt.session.warehouse_root``) unless a ``store`` is passed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatt.functions.text import loose_key
from nightwatt.operators import drift, energy, marts, periods, quality
from nightwatt.plans import views
from nightwatt.plans.jobs import DEFAULT_MONTH
from nightwatt.plans.model import MonthlyModel
from nightwatt.schemas import RAW_CONNECTIONS, RAW_EQUIPMENT, RAW_RATE_HISTORY
from nightwatt.session import new_run_id, source_tag, warehouse_root
from nightwatt.sources import billing
from nightwatt.sources.appends import append
from nightwatt.sources.buckets import BucketedTable
from nightwatt.sources.files import write_csv_file
from nightwatt.sources.store import TableStore
from nightwatt.sources.tables import read_source

log = logging.getLogger(__name__)

RAW_TABLES = ("raw_connections", "raw_equipment", "raw_rate_history")
SEED_TABLES = ("seed_rate_wattage", "seed_darkness_daily", "seed_street_lights")
MART_TABLES = ("rental_mart", "street_mart")

_REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                               T.StructField("row_count", T.LongType())])


class LoadRefused(RuntimeError):
    """A raw table's extract broke its contract; the table keeps its previous content."""


class RefreshFailed(RuntimeError):
    """The monthly run ended with an error; ``report`` lists the tables it did write."""

    def __init__(self, message: str, report: list[tuple[str, int]], gate: list | None = None):
        super().__init__(message)
        self.report = report
        self.gate = gate


def default_store(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> TableStore:
    """``store``, else the store of ``source_dir`` under the session's warehouse root."""
    return store or TableStore(spark, f"{warehouse_root(spark)}/{source_tag(source_dir)}")


def _report(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(n, int(c)) for n, c in rows], _REPORT_SCHEMA)


# raw billing tables ----------------------------------------------------------------------
def _required(spec) -> list[str]:
    return [c[0] for c in spec if c[3]]


def contract_metrics(spec) -> dict:
    """Aggregates observed while a raw table is written: NULLs per required column."""
    return {f"null_{c}": F.count_if(F.col(c).isNull()) for c in _required(spec)}


def repeated_keys(df: DataFrame, key: str) -> int:
    """Whether some non-NULL ``key`` repeats ignoring case and trailing blanks (0 or 1)."""
    return (df.where(F.col(key).isNotNull()).groupBy(loose_key(key)).count()
            .where("count > 1").limit(1).count())


def _refusal(table: str, rows: int, found: dict, allow_empty: bool = False) -> str | None:
    if not rows and not allow_empty:
        return f"{table}: the extract is empty"
    nulls = [k[len("null_"):] for k, v in found.items() if k.startswith("null_") and v]
    if nulls:
        return f"{table}: NULL in required column(s) {', '.join(nulls)}"
    if found.get("repeated"):
        return f"{table}: equipment_id repeats ignoring case and trailing blanks"
    return None


def billing_extracts(spark: SparkSession, source_dir: str) -> list[tuple[str, DataFrame, list, str | None]]:
    """(raw table, conformed extract, declared spec, unique key) in load order."""
    return [
        ("raw_connections", billing.ingest_connections(read_source(spark, source_dir, "connection_master")),
         RAW_CONNECTIONS, None),
        ("raw_equipment", billing.ingest_equipment(read_source(spark, source_dir, "equipment_master")),
         RAW_EQUIPMENT, "equipment_id"),
        ("raw_rate_history", billing.ingest_rate_history(read_source(spark, source_dir, "rate_history")),
         RAW_RATE_HISTORY, None),
    ]


def load_raw_tables(spark: SparkSession, source_dir: str, store: TableStore, version: str,
                    allow_empty: bool = False,
                    on_step: Callable[[str], None] | None = None) -> list[tuple[str, int]]:
    """Check and replace the three raw billing tables, one at a time.

    Each extract is written once, to a folder no reader sees, while its row count and
    NULL counts are observed in the same pass; only if the contract holds is the new
    version committed. A table whose extract is empty (unless ``allow_empty``), has a
    NULL required column, or repeats equipment is refused: it keeps its previous
    version, later tables are not refreshed, and ``LoadRefused`` is raised. Tables
    already committed under ``version`` are kept as they are.
    """
    written = []
    for table, df, spec, key in billing_extracts(spark, source_dir):
        done = full_refresh(store, df, table, version, spec, key, allow_empty)
        written.append((table, done.rows))
        if on_step:
            on_step(table)
    return written


def full_refresh(store: TableStore, df: DataFrame, table: str, version: str, spec,
                 unique_key: str | None = None, allow_empty: bool = False):
    """Replace all rows of one raw table with ``df``, or refuse and keep the old ones.

    The extract is written once to an unpublished folder while its row count and the
    NULLs of its required columns are observed; the new version is committed only if
    the extract is not empty (unless ``allow_empty``), fills every required column and,
    with ``unique_key``, repeats no key ignoring case and trailing blanks. Otherwise
    ``LoadRefused`` is raised. A version already committed is returned as it is.
    """
    done = store.get(table, version)
    if done is not None:
        return done
    found = {"repeated": repeated_keys(df, unique_key)} if unique_key else {}
    problem = _refusal(table, 1, found)
    if problem:
        raise LoadRefused(problem)
    path, seen = store.stage(df, table, version, observe=contract_metrics(spec))
    problem = _refusal(table, seen["_rows"], seen, allow_empty)
    if problem:
        raise LoadRefused(problem)
    return store.commit(table, version, path, seen["_rows"])


def ingest_billing(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                   run_id: str | None = None) -> DataFrame:
    """Refresh the raw connections, equipment and rate history tables; one row per table
    with the rows written."""
    store = default_store(spark, source_dir, store)
    return _report(spark, load_raw_tables(spark, source_dir, store, run_id or new_run_id()))


def _refreshed(spark: SparkSession, source_dir: str, store: TableStore | None, table: str) -> DataFrame:
    store = default_store(spark, source_dir, store)
    df, spec, key = next(e[1:] for e in billing_extracts(spark, source_dir) if e[0] == table)
    return store.read(table, full_refresh(store, df, table, new_run_id(), spec, key).version)


def refresh_connections(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the raw connections with a new extract, or refuse it; the stored table."""
    return _refreshed(spark, source_dir, store, "raw_connections")


def refresh_equipment(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the raw equipment with a new extract, or refuse it; the stored table."""
    return _refreshed(spark, source_dir, store, "raw_equipment")


def refresh_rate_history(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the raw rate history with a new extract, or refuse it; the stored table."""
    return _refreshed(spark, source_dir, store, "raw_rate_history")


def _seeded(spark: SparkSession, source_dir: str, store: TableStore | None, table: str, rows: str) -> DataFrame:
    store = default_store(spark, source_dir, store)
    return store.read(table, store.write(getattr(MonthlyModel.from_sources(spark, source_dir), rows), table, new_run_id()).version)


def store_rate_wattage(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the rate-to-wattage seed with its declared types; the stored table."""
    return _seeded(spark, source_dir, store, "seed_rate_wattage", "rate_wattage")


def store_darkness(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the daily darkness seed with its declared types; the stored table."""
    return _seeded(spark, source_dir, store, "seed_darkness_daily", "darkness_daily")


def store_street_lights(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the GIS inventory with declared types, substation and feeder; the stored table."""
    return _seeded(spark, source_dir, store, "seed_street_lights", "street_lights")


# the monthly run ----------------------------------------------------------------------------
def stored_model(store: TableStore, version: str | None = None,
                 seeds_from: tuple[SparkSession, str] | None = None) -> MonthlyModel:
    """The model over raw tables (and seeds) as stored at ``version`` (default newest).

    Seeds come from the store when it holds them, else from ``seeds_from``
    (spark, source folder).
    """
    def seed(table: str, source: str) -> DataFrame:
        if store.has(table, version) or (version is None and store.has(table)):
            return store.read(table, version)
        if seeds_from is None:
            raise LookupError(f"no stored {table} and no source folder to read it from")
        return read_source(seeds_from[0], seeds_from[1], source)
    return MonthlyModel(
        raw_connections=store.read("raw_connections", version),
        raw_equipment=store.read("raw_equipment", version),
        raw_rate_history=store.read("raw_rate_history", version),
        rate_wattage_source=seed("seed_rate_wattage", "rate_wattage"),
        darkness_source=seed("seed_darkness_daily", "darkness_daily"),
        street_lights_source=seed("seed_street_lights", "street_lights"),
    )


def materialize_mart(store: TableStore, mart: DataFrame, name: str, version: str, month: int,
                     kwh_column: str):
    """Store a one-month mart as ``version`` of ``name``, replacing the previous one.

    The NULL kWh rows are counted during the write and reported as a warning; they stay
    in the mart.
    """
    c = store.write(mart, name, version, month=month,
                    observe={"null_kwh": F.count_if(F.col(kwh_column).isNull())})
    if c.extra.get("null_kwh"):
        log.warning("%s month %s: %s row(s) with NULL kWh", name, month, c.extra["null_kwh"])
    return c


def write_marts(model: MonthlyModel, store: TableStore, version: str, month: int,
                which=MART_TABLES, on_step=None) -> dict[str, object]:
    """Materialize the named marts of ``month`` from ``model``."""
    builders = {"rental_mart": (model.rental_mart, "KWH"), "street_mart": (model.street_mart, "kWh")}
    out = {}
    for name in which:
        build, kwh = builders[name]
        out[name] = materialize_mart(store, build(month), name, version, month, kwh)
        if on_step:
            on_step(name)
    return out


def monthly_refresh_run(spark: SparkSession, source_dir: str, month=None, store: TableStore | None = None,
                        run_id: str | None = None,
                        on_step: Callable[[str], None] | None = None) -> list[tuple[str, int]]:
    """The whole monthly run; returns (table, rows) for the eight tables it wrote.

    Order: the month is resolved (an invalid month fails before anything is written);
    the raw billing tables are replaced one at a time; the seeds are loaded with their
    declared types; the nine checks run on this run's tables; each mart is written
    unless an error check it depends on failed. Warnings never block. After any error
    ``RefreshFailed`` is raised, listing what was written.
    """
    m = marts.resolve_report_month(month)
    store = default_store(spark, source_dir, store)
    run_id = run_id or new_run_id()
    manifest = {"run_id": run_id, "month": m, "source_dir": source_dir, "state": "started",
                "started_at": datetime.now(timezone.utc).isoformat()}
    store.put_document(run_id, manifest)
    report: list[tuple[str, int]] = []
    refused: list[str] = []
    for table, df, spec, key in billing_extracts(spark, source_dir):
        try:
            report.append((table, full_refresh(store, df, table, run_id, spec, key).rows))
        except LoadRefused as refusal:
            refused.append(str(refusal))
            continue
        if on_step:
            on_step(table)
    seeds_src = MonthlyModel.from_sources(spark, source_dir)
    for table, df in (("seed_rate_wattage", seeds_src.rate_wattage),
                      ("seed_darkness_daily", seeds_src.darkness_daily),
                      ("seed_street_lights", seeds_src.street_lights)):
        c = store.write(df, table, run_id)
        report.append((table, c.rows))
        if on_step:
            on_step(table)
    # with a billing table refused, the checks say what is wrong with the extracts, and the
    # streetlight mart, which does not need them, is still written
    model = seeds_src if refused else stored_model(store, run_id)
    if not refused:
        # check 6 and the rental mart both need the resolved rates: stored once for the run,
        # they outlive lost executors and a resumed run finds them
        store.write(model.connection_info, "connection_info", run_id)
        model.connection_info = store.read("connection_info", run_id)
    gate = quality.error_checks(model.raw_connections, model.raw_equipment, model.raw_rate_history,
                                model.connection_info, model.in_scope_lights,
                                model.monthly_darkness).collect()
    blocked = {"rental_mart"} if refused else set()
    for row in gate:
        if row["status"] == "fail":
            blocked.update(quality.BLOCKS.get(row["check_id"], ()))
    allowed = [t for t in MART_TABLES if t not in blocked]
    written = write_marts(model, store, run_id, m, allowed, on_step)
    report += [(t, written[t].rows) for t in allowed]
    checks = [list(r) for r in gate] + [list(r) for r in quality.warning_rows(
        *[written[t].extra.get("null_kwh", 0) if t in written else 0 for t in MART_TABLES])
        if r[2] in written]
    manifest["checks"] = checks
    if not refused and views.are_published(store):
        views.publish(spark, model, store, run_id)
    if blocked:
        failed = refused + [f"{r['check_id']} {r['check_name']} on {r['table_name']}" for r in gate if r["status"] == "fail"]
        store.put_document(run_id, {**manifest, "state": "failed", "error": "; ".join(failed)})
        raise RefreshFailed("error checks failed: " + "; ".join(failed), report, gate)
    store.put_document(run_id, {**manifest, "state": "finished",
                                "finished_at": datetime.now(timezone.utc).isoformat()})
    return report


def monthly_refresh(spark: SparkSession, source_dir: str, month=None,
                    store: TableStore | None = None, run_id: str | None = None) -> DataFrame:
    """The monthly run as a job: eight rows (table_name, row_count). Without a month, it
    is that of the run's UTC start date."""
    return _report(spark, monthly_refresh_run(spark, source_dir, month, store, run_id))


def unfinished_run(store: TableStore, month: int) -> str | None:
    """The newest run for ``month`` that started and neither finished nor failed."""
    runs = [(rid, doc) for rid, doc in store.documents().items()
            if doc.get("state") == "started" and doc.get("month") == month]
    return max(runs)[0] if runs else None


def resume_monthly_refresh(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                           store: TableStore | None = None, run_id: str | None = None) -> DataFrame:
    """Finish the newest interrupted monthly run for the month (or ``run_id``).

    Tables that run already committed are kept; the rest are written under the same
    run id, so the marts come from that run's raw tables only. With no interrupted run
    this is a fresh monthly run.
    """
    m = marts.resolve_report_month(month)
    store = default_store(spark, source_dir, store)
    rid = run_id or unfinished_run(store, m)
    return _report(spark, monthly_refresh_run(spark, source_dir, m, store, rid))


def rebuild_marts_from_raw(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                           store: TableStore | None = None) -> DataFrame:
    """Rebuild both marts for a month from the newest stored raw tables and seeds
    (seeds not stored are read from ``source_dir``), without a new extract. Raw tables
    are only read. Rows: (mart, row_count, null_kwh)."""
    m = marts.resolve_report_month(month)
    store = default_store(spark, source_dir, store)
    model = stored_model(store, None, seeds_from=(spark, source_dir))
    written = write_marts(model, store, new_run_id(), m)
    schema = "mart string, row_count bigint, null_kwh bigint"
    return spark.createDataFrame([(t, c.rows, int(c.extra.get("null_kwh", 0))) for t, c in written.items()],
                                 schema)


def last_run(store: TableStore, month: int) -> str | None:
    """The newest run for ``month`` that came to its end, with or without an error."""
    return max((rid for rid, doc in store.documents().items()
                if doc.get("state") in ("finished", "failed") and doc.get("month") == month), default=None)


def check_stored_run(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH, store: TableStore | None = None,
                     run_id: str | None = None, tables: Iterable[str] | None = None) -> DataFrame:
    """Repeat the nine checks on what the last monthly run for ``month`` (or ``run_id``) stored.

    Only tables of that run are read: no source extract, and nothing is written.
    ``tables`` restricts the checks to those of some tables, by the ``table_name`` of the
    result. A check that needs a table which the run did not store, such as a blocked
    mart, has the status ``missing`` and NULL failures. Without such a run, LookupError.
    """
    m = marts.resolve_report_month(month)
    store = default_store(spark, source_dir, store)
    run_id = run_id or last_run(store, m)
    if run_id is None:
        raise LookupError(f"no monthly run for month {m} is stored")
    kept = {t: store.read(t, run_id) for t in RAW_TABLES + SEED_TABLES + MART_TABLES if store.has(t, run_id)}
    model = MonthlyModel(*[kept.get(t) for t in RAW_TABLES + SEED_TABLES])
    checks = {
        "raw_connections": (["raw_connections"], lambda: quality.connection_checks(model.raw_connections)),
        "raw_equipment": (["raw_equipment"], lambda: quality.equipment_checks(model.raw_equipment)),
        "raw_rate_history": (["raw_rate_history"], lambda: quality.history_checks(model.raw_rate_history)),
        "rental_monthly_kwh": ([*RAW_TABLES, "seed_rate_wattage", "seed_darkness_daily"],
                               lambda: quality.rental_estimate_checks(model.connection_info, model.monthly_darkness)),
        "street_monthly_kwh": (["seed_street_lights", "seed_darkness_daily"],
                               lambda: quality.street_estimate_checks(model.in_scope_lights, model.monthly_darkness)),
        "rental_mart": (["rental_mart"], lambda: quality.rental_mart_checks(kept["rental_mart"], "KWH")),
        "street_mart": (["street_mart"], lambda: quality.street_mart_checks(kept["street_mart"], "kWh")),
    }
    chosen = list(checks) if tables is None else list(tables)
    return reduce(DataFrame.unionByName, [
        checks[t][1]() if all(needed in kept for needed in checks[t][0]) else quality.missing_table(spark, t)
        for t in chosen])


# marts and files ----------------------------------------------------------------------------
def build_rental_mart(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                      store: TableStore | None = None) -> DataFrame:
    """Store the one-month rental mart (replacing the previous one) and return it."""
    m = marts.resolve_report_month(month)
    store = default_store(spark, source_dir, store)
    model = MonthlyModel.from_sources(spark, source_dir)
    c = write_marts(model, store, new_run_id(), m, ("rental_mart",))["rental_mart"]
    return store.read("rental_mart", c.version)


def build_street_mart(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                      store: TableStore | None = None) -> DataFrame:
    """Store the one-month streetlight mart (replacing the previous one) and return it."""
    m = marts.resolve_report_month(month)
    store = default_store(spark, source_dir, store)
    model = MonthlyModel.from_sources(spark, source_dir)
    c = write_marts(model, store, new_run_id(), m, ("street_mart",))["street_mart"]
    return store.read("street_mart", c.version)


def row_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows that two tables with the same columns hold a different number of times.

    ``change`` is 'added' where the later table holds more copies, else 'withdrawn', and
    ``copies`` the difference. NULL equals NULL. Rows are counted before they are shuffled.
    """
    counted = later.withColumn("_n", F.lit(1)).unionByName(earlier.withColumn("_n", F.lit(-1)))
    return (counted.groupBy(*[F.col(f"`{c}`") for c in later.columns]).agg(F.sum("_n").alias("_n")).where("_n != 0")
            .select(*[F.col(f"`{c}`") for c in later.columns], F.when(F.col("_n") > 0, "added").otherwise("withdrawn").alias("change"),
                    F.abs("_n").alias("copies")))


def stored_row_changes(store: TableStore, table: str, earlier: str, later: str) -> DataFrame:
    """``row_changes`` between two stored versions of a table."""
    return row_changes(store.read(table, earlier), store.read(table, later))


def model_as_of(spark: SparkSession, source_dir: str, moment: str) -> MonthlyModel:
    """The model over the connections and rates written before ``moment``; equipment and
    seeds carry no time and are taken whole."""
    def written(name: str) -> DataFrame:
        return read_source(spark, source_dir, name).where(F.col("modified_at") < F.lit(moment).cast("timestamp_ntz"))
    return replace(MonthlyModel.from_sources(spark, source_dir),
                   raw_connections=billing.ingest_connections(written("connection_master")),
                   raw_rate_history=billing.ingest_rate_history(written("rate_history")))


def rental_mart_changes(spark: SparkSession, source_dir: str, month=3, moment: str = "2026-07-01",
                        store: TableStore | None = None) -> DataFrame:
    """What the rental importer rows of a month gained and lost since ``moment``.

    Stores the mart as it would have been then and as it is now, and compares the two.
    """
    m = marts.resolve_report_month(month)
    store = default_store(spark, source_dir, store)
    models = model_as_of(spark, source_dir, moment), MonthlyModel.from_sources(spark, source_dir)
    table = f"compared/rental_m{m:02d}"
    then, now = (materialize_mart(store, model.rental_mart(m), table, new_run_id(), m, "KWH").version for model in models)
    return stored_row_changes(store, table, then, now)


def settle_rental_year(spark: SparkSession, source_dir: str, year: int = 2024, store: TableStore | None = None) -> DataFrame:
    """Store and return a past year's rental energy per location and month, to the day."""
    store = default_store(spark, source_dir, store)
    model = MonthlyModel.from_sources(spark, source_dir)
    history = billing.ingest_rate_history(read_source(spark, source_dir, "rate_history"), keep_modified_at=True)
    settled = periods.settle_rental_year(model.raw_connections, history, model.rate_wattage, model.darkness_daily, year)
    table = f"settlements/rental_{year}"
    return store.read(table, store.write(settled, table, new_run_id(), year=year).version)


INPUT_PROFILES = "input_profiles"


def monthly_input_drift(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Profile the billing rows written since the last run, add the profiles to the stored
    ones, and compare each month with the one before, from the stored profiles alone."""
    store = default_store(spark, source_dir, store)
    seen = {r["measure"]: r["until"] for r in store.read(INPUT_PROFILES).groupBy("measure").agg(
        F.max("written_until").cast("string").alias("until")).collect()} if store.has(INPUT_PROFILES) else {}

    def unseen(name: str, measure: str) -> DataFrame:
        rows = read_source(spark, source_dir, name)
        return rows.where(F.col("modified_at") > F.lit(seen[measure]).cast("timestamp_ntz")) if measure in seen else rows

    connections = billing.ingest_connections(unseen("connection_master", "lights"), keep_modified_at=True)
    history = billing.ingest_rate_history(unseen("rate_history", "wattage"), keep_modified_at=True)
    rate_wattage = MonthlyModel.from_sources(spark, source_dir).rate_wattage
    append(store, drift.connection_profiles(connections).unionByName(drift.history_profiles(history, rate_wattage)),
           INPUT_PROFILES, drift.merge_profiles)
    return drift.monthly_drift(store.read(INPUT_PROFILES))


#: CSV rules of the importer files: UTF-8, comma, NULL as an empty field, the
#: empty string quoted, quotes doubled, and blanks kept.
IMPORTER_CSV = {
    "header": "false", "sep": ",", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
}
#: Reading back: an unquoted empty field is NULL and a quoted one the empty string. The
#: parser hands unquoted empties over as ``nullValue``, so a character that never occurs
#: in importer text (U+0001) keeps the two apart.
IMPORTER_CSV_READ = {**IMPORTER_CSV, "nullValue": "\u0001", "emptyValue": "", "multiLine": "true",
                     "mode": "FAILFAST"}


def export_importer_file(store: TableStore, mart: DataFrame, name: str, version: str) -> DataFrame:
    """Write a mart as the importer's file, one CSV with a header line, and read it back.

    All tasks write their rows in parallel; the parts are then joined as bytes. The stored
    version of ``name`` is the file, so a new export replaces the previous one atomically.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in mart.columns])
    done = store.get(name, version)
    if done is None:
        breaks = reduce(Column.__or__, [F.coalesce(F.col(f"`{c}`").rlike("[\r\n]"), F.lit(False)) for c in mart.columns])
        file = f"{store.data_path(name, version)}.csv"
        seen = write_csv_file(mart, file, IMPORTER_CSV, {"line_breaks": F.count_if(breaks)})
        done = store.commit(name, version, file, seen["_rows"], "csv", line_breaks=seen["line_breaks"])
    # only a file with line breaks inside values must be parsed in one piece
    options = {**IMPORTER_CSV_READ, "header": "true", "multiLine": str(done.extra["line_breaks"] > 0).lower()}
    return store.read(name, done.version, options=options, schema=schema)


def export_rental_file(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                       store: TableStore | None = None) -> DataFrame:
    """Write the one-month rental mart as its importer file and return what it holds."""
    m = marts.resolve_report_month(month)
    store = default_store(spark, source_dir, store)
    mart = MonthlyModel.from_sources(spark, source_dir).rental_mart(m)
    return export_importer_file(store, mart, f"exports/rental_m{m:02d}", new_run_id())


def export_street_file(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH,
                       store: TableStore | None = None) -> DataFrame:
    """Write the one-month streetlight mart as its importer file and return what it holds."""
    m = marts.resolve_report_month(month)
    store = default_store(spark, source_dir, store)
    mart = MonthlyModel.from_sources(spark, source_dir).street_mart(m)
    return export_importer_file(store, mart, f"exports/street_m{m:02d}", new_run_id())


def backfill_all_months(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Both marts for all twelve months, each (population, month) stored on its own.

    Each population is one Spark job that writes the twelve months as partitions of
    one folder; a commit per month then publishes that month's partition as its own
    table (``backfill/<population>/m<MM>``), so a single month can later be read or
    replaced alone. Rows: (population, month_num, rows, null_kwh).
    """
    store = default_store(spark, source_dir, store)
    model = MonthlyModel.from_sources(spark, source_dir)
    version = new_run_id()
    out = []
    for population, tall, layout, kwh in (
            ("rental", model.rental_monthly_kwh(), marts.rental_layout, "KWH"),
            ("street", model.street_monthly_kwh(), marts.street_layout, "kWh")):
        rows = layout(tall, keep_month=True)
        stats = {}
        for mm in energy.MONTHS:
            in_month = F.col("month_num") == F.lit(mm)
            stats[f"rows_{mm}"] = F.count_if(in_month)
            stats[f"null_{mm}"] = F.count_if(in_month & F.col(kwh).isNull())
        c = store.write(rows, f"backfill/{population}/_all", version, partition_by=["month_num"],
                        observe=stats)
        for mm in energy.MONTHS:
            table = f"backfill/{population}/m{mm:02d}"
            n, nulls = int(c.extra[f"rows_{mm}"]), int(c.extra[f"null_{mm}"])
            if n:
                store.commit(table, version, f"{c.path}/month_num={mm}", n, null_kwh=nulls)
            else:
                # a month without rows has no partition folder: store an empty table instead
                store.write(rows.drop("month_num").limit(0), table, version, null_kwh=0)
            out.append((population, mm, n, nulls))
    return spark.createDataFrame(out, "population string, month_num tinyint, rows bigint, null_kwh bigint")


# views ------------------------------------------------------------------------------------
def publish_views(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the staged and intermediate results and name them as catalog views.

    Once published, every monthly run moves the views to its own results. Returns
    (view_name, layer, row_count), the counts coming from queries of the views themselves.
    """
    store = default_store(spark, source_dir, store)
    views.publish(spark, MonthlyModel.from_sources(spark, source_dir), store, new_run_id())
    return reduce(DataFrame.unionByName, [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), F.lit(layer).alias("layer"), "row_count")
        for name, (layer, _) in views.VIEWS.items()])


# incremental connections ------------------------------------------------------------------
INCREMENTAL_TABLE = "raw_connections_incremental"


def ordered_version(columns: list[str]) -> Column:
    """A connection row as a struct whose maximum is the version to keep."""
    return F.struct("modified_at", F.col("connection_date").isNotNull().alias("_has_date"), "connection_date",
                    *[c for c in columns if c not in ("modified_at", "connection_date")])


def merge_connections(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert conformed connection rows by loose (location, equipment) key.

    Per key the version with the latest ``modified_at`` wins, then the later connection
    date (NULL lowest); exact repeats collapse. Written as ``max(struct(...))`` per key,
    a hash aggregate with a map-side step, so a key with many versions never gathers in
    one task before it is reduced.
    """
    rows = changes if current is None else current.unionByName(changes)
    return (rows.groupBy(loose_key("location_id").alias("_loc"), loose_key("equipment_id").alias("_eq"))
            .agg(F.max(ordered_version(rows.columns)).alias("_v"))
            .select(*[F.col(f"_v.{c}").alias(c) for c in rows.columns]))


def incremental_ingest_run(spark: SparkSession, connection_master: DataFrame, store: TableStore,
                           run_id: str | None = None) -> tuple[str, int]:
    """Merge source rows changed since the stored high-water mark into the stored table.

    Only buckets with a changed connection are read and written. The new table and its
    high-water mark are committed together in one marker, so a run that stops before the
    commit is simply redone, and one that committed is never merged twice. Returns
    (version, rows).
    """
    prev = store.get(INCREMENTAL_TABLE)
    hwm = prev.extra.get("high_water_mark") if prev else None
    source = connection_master
    if hwm:
        source = source.where(F.col("modified_at") > F.lit(hwm).cast("timestamp_ntz"))
    table = BucketedTable(store, INCREMENTAL_TABLE, [loose_key("location_id"), loose_key("equipment_id")])
    c = table.merge(billing.ingest_connections(source, keep_modified_at=True), merge_connections, run_id or new_run_id(),
                    observe={"high_water_mark": F.max("modified_at").cast("string")},
                    notes=lambda seen: {"high_water_mark": seen["high_water_mark"] or hwm})
    return c.version, c.rows


def incremental_ingest_billing(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bring the incrementally kept raw connections table up to date and return it."""
    store = default_store(spark, source_dir, store)
    version, _ = incremental_ingest_run(spark, read_source(spark, source_dir, "connection_master"), store)
    return store.read(INCREMENTAL_TABLE, version)
