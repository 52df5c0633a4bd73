"""Billing database extracts and warehouse loads over JDBC.

The extract pushes the lighting scope and the projection into the source query, so the
billing database returns only lighting rows and the columns the raw layer keeps, and
reads in parallel slices of a numeric column (or a list of predicates). The load writes
each raw table through a staging table and swaps it in with one transaction per table,
so readers of the warehouse never see a half-loaded table and a failure leaves the
previous content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightwatt.sources import billing

#: Source queries of the three lighting extracts: the billing columns the raw layer keeps,
#: restricted to lighting equipment at the source. Names stay the billing system's so the
#: same conform step (``nightwatt.sources.billing``) applies as to file extracts.
EXTRACT_QUERIES = {
    "connection_master": (
        "SELECT location, equipment, connection_date, disconnection_date, connection_status, consumption "
        "FROM connection_master WHERE LOWER(SUBSTRING(equipment, 1, 2)) = 'zz'"),
    "equipment_master": (
        "SELECT equipment, equipment_class "
        "FROM equipment_master WHERE LOWER(SUBSTRING(equipment, 1, 2)) = 'zz'"),
    "rate_history": (
        "SELECT um_location_id, um_equipment_id, um_connect_seq, umtar1, modified_at "
        "FROM rate_history WHERE LOWER(SUBSTRING(um_equipment_id, 1, 2)) = 'zz'"),
}


def jdbc_extract(spark: SparkSession, url: str, query: str, options: dict | None = None,
                 partition_column: str | None = None, lower_bound=None, upper_bound=None,
                 num_partitions: int | None = None, predicates: list[str] | None = None) -> DataFrame:
    """Read the rows of ``query`` from a JDBC source.

    The query runs at the source as a derived table, so its filter and projection are
    evaluated there. Parallel reads split on ``partition_column`` between the bounds,
    or run one task per predicate in ``predicates``.
    """
    opts = dict(options or {})
    table = f"({query}) src"
    if predicates:
        props = {k: str(v) for k, v in opts.items()}
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**opts)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    return reader.load()


def remote_extracts(spark: SparkSession, url: str, options: dict | None = None,
                    slices: dict | None = None) -> dict[str, DataFrame]:
    """The three lighting extracts read from the billing database, conformed for the raw
    layer. ``slices`` maps a source table to ``jdbc_extract`` keyword arguments for a
    parallel read (a numeric partition column and bounds, or predicates)."""
    conform = {"connection_master": ("raw_connections", billing.ingest_connections),
               "equipment_master": ("raw_equipment", billing.ingest_equipment),
               "rate_history": ("raw_rate_history", billing.ingest_rate_history)}
    out = {}
    for source, query in EXTRACT_QUERIES.items():
        raw = jdbc_extract(spark, url, query, options, **(slices or {}).get(source, {}))
        name, fn = conform[source]
        out[name] = fn(raw)
    return out


def jdbc_replace(df: DataFrame, url: str, table: str, run_id: str, options: dict | None = None,
                 batch_size: int = 10_000) -> int:
    """Replace the rows of ``table`` with ``df``, committing once for the table.

    Executors write ``<table>_load_<run_id>`` in parallel batches; then, on the
    Spark driver, one transaction empties the target, copies the staged rows in and
    commits, and the staging table this call created is dropped. Returns the rows loaded.
    """
    opts = dict(options or {})
    staging = f"{table}_load_{run_id}".replace("-", "_")
    (df.write.format("jdbc").option("url", url).option("dbtable", staging)
     .option("batchsize", str(batch_size)).options(**opts).mode("errorifexists").save())
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in opts.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"DELETE FROM {table}")
        rows = stmt.executeUpdate(f"INSERT INTO {table} SELECT * FROM {staging}")
        conn.commit()
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
        return int(rows)
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
