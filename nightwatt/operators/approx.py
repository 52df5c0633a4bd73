"""Approximate aggregates cheap enough for the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatt.functions.text import loose_key, upper_key

#: Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01

#: Accuracy of the quantile sketch: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_equipment_by_rate(raw_history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per rate code (upper case, no trailing blanks): a HyperLogLog estimate of distinct
    equipment (loose keys) and the exact row count. Sketches merge map-side, so the
    shuffle carries one small sketch per code and partition."""
    return (raw_history.groupBy(upper_key("rate1").alias("code_key"))
            .agg(F.approx_count_distinct(loose_key("equipment_id"), rsd).cast("bigint").alias("approx_equipment"),
                 F.count(F.lit(1)).alias("history_rows")))


def approx_kwh_quantiles(rental_tall: DataFrame, street_tall: DataFrame, month: int,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of one month's resolved kWh per population."""
    def one(df, population):
        vals = df.where((F.col("month_num") == F.lit(month).cast("tinyint")) & F.col("est_kwh").isNotNull())
        q = F.percentile_approx("est_kwh", [0.5, 0.9, 0.99], accuracy)
        return (vals.agg(F.count(F.lit(1)).alias("resolved"), q.alias("_q"))
                .select(F.lit(population).alias("population"), F.lit(month).cast("tinyint").alias("month_num"),
                        "resolved", F.col("_q")[0].cast("int").alias("p50"),
                        F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))
    return one(rental_tall, "rental").unionByName(one(street_tall, "street"))
