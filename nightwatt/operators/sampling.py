"""Stratified random sample of streetlights for field surveys.

From a stratum of n lights exactly max(1, round(f x n)) distinct lights are drawn,
halves rounding up, each light equally likely. Each light gets a seeded 64-bit hash of
its id; the sample of a stratum is its k lights with the smallest hashes, which is a
uniform draw without replacement that is repeatable for a given seed and independent of
partitioning.

The k smallest are found without sorting a whole stratum in one task: a histogram of
the hash's top bits per stratum (a small grouped count) locates, for each stratum, the
bucket holding the k-th hash. Buckets below it are taken whole; only the rows of that
one boundary bucket (about n / 4096 of the stratum) are ranked.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightwatt.functions.layout import account_number

#: Bits of the hash used for the histogram (4096 buckets).
BUCKET_BITS = 12


def stratum_sizes(n, fraction: float):
    """Lights drawn from a stratum of ``n``: max(1, round(f x n)), halves up."""
    f = F.lit(Decimal(str(fraction)))
    return F.greatest(F.lit(1).cast("bigint"), F.floor(n * f + F.lit(Decimal("0.5"))).cast("bigint"))


def stratified_sample(df: DataFrame, stratum: str, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Rows of ``df`` drawn per stratum (compared exactly, NULL as one stratum)."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    h = F.xxhash64(F.lit(int(seed)), F.col(id_col))
    keyed = (df.withColumn("_b", F.shiftrightunsigned(h, 64 - BUCKET_BITS))
             .withColumn("_low", h.bitwiseAND(F.lit((1 << (64 - BUCKET_BITS)) - 1))))
    s = F.col(stratum)
    hist = keyed.groupBy(s.alias("_s"), "_b").agg(F.count(F.lit(1)).alias("_c"))
    w_cum = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = (hist.withColumn("_cum", F.sum("_c").over(w_cum))
            .withColumn("_n", F.sum("_c").over(Window.partitionBy("_s")))
            .withColumn("_k", stratum_sizes(F.col("_n"), fraction)))
    bounds = (hist.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
              .select("_s", F.col("_b").alias("_bstar"),
                      (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_need")))
    joined = keyed.join(bounds, s.eqNullSafe(bounds["_s"]))
    below = joined.where(F.col("_b") < F.col("_bstar"))
    edge = joined.where(F.col("_b") == F.col("_bstar"))
    rank = F.row_number().over(Window.partitionBy("_s").orderBy("_low", id_col))
    edge = edge.withColumn("_r", rank).where(F.col("_r") <= F.col("_need")).drop("_r")
    return below.unionByName(edge).drop("_b", "_low", "_s", "_bstar", "_need")


def field_audit_sample(in_scope: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Sample of in-scope streetlights stratified by substation."""
    return (stratified_sample(in_scope, "substation", "object_id_1", fraction, seed)
            .select("object_id_1", "substation", "feeder",
                    account_number("light_number", "object_id_1").alias("account_number")))
