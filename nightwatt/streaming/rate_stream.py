"""The rate history read as a stream.

New rate-history files land in a folder; Structured Streaming picks them up in any
number of micro-batches, in any order of ``modified_at``. Progress lives in a checkpoint
under the session's checkpoint folder, named after the sink, so a stopped job restarts
where it left off: a file is processed once however often the job stops.

* ``stream_rate_history_ingest`` appends conformed lighting rows to the raw rate history
  through Spark's file sink, whose commit log makes the append exactly once.
* ``stream_current_rate`` keeps each equipment's current rate as streaming aggregate
  state (the same ``max(struct(connect_seq, rate1))`` as the batch job, so a late row
  with a lower sequence never displaces a higher one) and appends the keys that each
  micro-batch changed, merging small appends as they gather; readers take the greatest
  value per key. A batch replayed after a failure changes nothing.
* ``rate_activity_by_month`` counts rows per calendar month of ``modified_at`` and rate
  code. No watermark is set: late rows count in their own month however late they come,
  and the state holds one counter per (month, code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatt.functions.text import is_lighting_tag, loose_key
from nightwatt.operators.energy import wattage_lookup
from nightwatt.operators.rates import active_connections, latest_rate
from nightwatt.plans.model import MonthlyModel
from nightwatt.session import checkpoint_root, new_run_id, source_tag, warehouse_root
from nightwatt.sources import billing
from nightwatt.sources.appends import append
from nightwatt.sources.store import TableStore
from nightwatt.sources.tables import source_path


def rate_history_stream(spark: SparkSession, path: str, file_pattern: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of rate-history Parquet files under ``path``.

    The schema is taken from the files present (a streaming read needs it up front);
    ``file_pattern`` restricts the files picked up, for a folder shared with other data.
    """
    schema = spark.read.parquet(path if file_pattern is None else f"{path}/{file_pattern}").schema
    # the file source skips files much older than the newest one it has seen; late
    # extracts can carry old timestamps, so no file is too old to be picked up
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _source_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source folder's rate history as a stream (a folder of files or one file)."""
    p = source_path(source_dir, "rate_history")
    path = spark._jvm.org.apache.hadoop.fs.Path(p)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    if path.getFileSystem(conf).getFileStatus(path).isDirectory():
        return rate_history_stream(spark, p)
    return rate_history_stream(spark, source_dir.rstrip("/"), "rate_history.parquet")


def checkpoint_for(spark: SparkSession, sink: str) -> str:
    """The checkpoint of the stream that writes ``sink``.

    Progress belongs to the sink it was made for: a stream writing a new sink starts from
    the beginning, one writing the same sink resumes.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/streams/{source_tag(sink)}"


def _stream_root(spark: SparkSession, source_dir: str) -> str:
    return f"{warehouse_root(spark)}/{source_tag(source_dir)}/streams"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_rate_history_stream(stream: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Append conformed lighting rows of ``stream`` to ``sink_path`` (Parquet, exactly
    once) until no input is left."""
    conformed = billing.ingest_rate_history(stream)
    q = (conformed.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink_path))
    _run(q)


def stream_rate_history_ingest(spark: SparkSession, source_dir: str, sink_path: str | None = None) -> DataFrame:
    """Ingest the source folder's rate history as a stream and return the raw table."""
    sink_path = sink_path or f"{_stream_root(spark, source_dir)}/raw_rate_history"
    ingest_rate_history_stream(_source_stream(spark, source_dir), sink_path, checkpoint_for(spark, sink_path))
    return spark.read.parquet(sink_path)


CURRENT_RATE_TABLE = "current_rate_stream"


def _latest(rates: DataFrame) -> DataFrame:
    """The greatest (sequence, code) of each equipment."""
    return (rates.groupBy("equipment_key").agg(F.max(F.struct("connect_seq", "rate1")).alias("_top"))
            .select("equipment_key", "_top.*"))


def stored_current_rate(store: TableStore, table: str = CURRENT_RATE_TABLE) -> DataFrame:
    """The current rate per equipment over all batches stored so far. Each part of the table
    holds the latest rate that its batches saw; the current one is the latest of all."""
    return _latest(store.read(table))


def maintain_current_rate(stream: DataFrame, active: DataFrame, store: TableStore, checkpoint: str,
                          table: str = CURRENT_RATE_TABLE) -> None:
    """Keep ``table`` equal to the current rate of the history seen so far."""
    conformed = billing.ingest_rate_history(stream)
    pairs = active.select(loose_key("location_id").alias("_loc"), loose_key("equipment_id").alias("_eq"))
    scoped = (conformed.withColumn("_loc", loose_key("location_id")).withColumn("_eq", loose_key("equipment_id"))
              .join(pairs, ["_loc", "_eq"], "left_semi").drop("_loc", "_eq"))
    q = (latest_rate(scoped).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True)
         .foreachBatch(lambda batch, _: append(store, batch, table, _latest)).start())
    _run(q)


def stream_current_rate(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Maintain the current rate from the streamed history and return the table."""
    store = store or TableStore(spark, _stream_root(spark, source_dir))
    active = active_connections(MonthlyModel.from_sources(spark, source_dir).raw_connections)
    maintain_current_rate(_source_stream(spark, source_dir), active, store,
                          checkpoint_for(spark, f"{store.root}/{CURRENT_RATE_TABLE}"))
    return stored_current_rate(store)


ACTIVITY_TABLE = "rate_activity_by_month"


def count_rate_activity(stream: DataFrame, rate_wattage: DataFrame, store: TableStore, checkpoint: str,
                        table: str = ACTIVITY_TABLE) -> None:
    """Keep ``table`` equal to the row counts per (month written, rate code) so far."""
    codes = wattage_lookup(rate_wattage).select("_rate", "bill_rate")
    counted = (stream.where(is_lighting_tag("um_equipment_id"))
               .withColumn("month_start", F.trunc(F.col("modified_at").cast("date"), "month")
                           .cast("timestamp_ntz"))
               .withColumn("_rate", loose_key("umtar1"))
               .join(codes, "_rate", "left")
               .groupBy("month_start", "bill_rate").agg(F.count(F.lit(1)).alias("rows")))
    q = (counted.writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True)
         .foreachBatch(lambda batch, _: store.write(batch, table, new_run_id())).start())
    _run(q)


def rate_activity_by_month(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rate-history rows per calendar month written and rate code, from the stream."""
    store = store or TableStore(spark, _stream_root(spark, source_dir))
    rate_wattage = MonthlyModel.from_sources(spark, source_dir).rate_wattage
    count_rate_activity(_source_stream(spark, source_dir), rate_wattage, store,
                        checkpoint_for(spark, f"{store.root}/{ACTIVITY_TABLE}"))
    return store.read(ACTIVITY_TABLE)
