"""Intermediate tables of one job, on storage that every executor shares.

A job that reuses an intermediate result, or that loops, writes it as Parquet under the
session's checkpoint folder and reads it back. That cuts the lineage, survives the loss
of an executor, and gives Spark the real size of the table for its join choices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightwatt.session import checkpoint_root, new_run_id


class ScratchTables:
    """Tables that one job writes under a freshly named folder of its own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark).rstrip('/')}/{name}-{new_run_id()}"
        self.paths: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back from storage."""
        path = f"{self.folder}/t{len(self.paths):05d}"
        df.write.mode("errorifexists").parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, keep: int = 0) -> None:
        """Remove the tables this job wrote, except the newest ``keep``.

        Only folders named by ``keep()`` in this very job are removed; the removal goes
        through Spark's own file system layer, so it works wherever the tables are.
        """
        old = self.paths[:len(self.paths) - keep]
        self.paths = self.paths[len(old):]
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        for path in old:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
