"""Monthly profiles of the billing rows, and how each month differs from the one before.

A profile is a row of counts and two sketches, one of the distinct equipment and one of the
values. Profiles of the same month merge into the profile of all their rows, so new rows are
profiled alone and months are compared without reading old rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightwatt.functions.text import loose_key
from nightwatt.operators.energy import attach_wattage

#: Sizes of the sketches: distinct counts within about 1 %, shares of values within 0.5 %.
DISTINCT_BITS, VALUE_ITEMS = 14, 800
#: A month's values are compared as this many quantiles.
STEPS = 200


def month_profiles(rows: DataFrame, measure: str, value: str) -> DataFrame:
    """One profile per calendar month of ``modified_at``; ``rows`` have an ``equipment_id``."""
    return (rows.where("modified_at IS NOT NULL").groupBy(F.lit(measure).alias("measure"), F.trunc(F.col("modified_at").cast("date"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(value).isNull()).alias("missing"),
                 F.max("modified_at").alias("written_until"),
                 F.hll_sketch_agg(loose_key("equipment_id"), DISTINCT_BITS).alias("equipment"),
                 F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), VALUE_ITEMS).alias("values")))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per measure and month, of all rows that the given ones cover."""
    return profiles.groupBy("measure", "month_start").agg(
        F.sum("row_count").alias("row_count"), F.sum("missing").alias("missing"), F.max("written_until").alias("written_until"),
        F.hll_union_agg("equipment").alias("equipment"), F.kll_merge_agg_bigint("values", VALUE_ITEMS).alias("values"))


def connection_profiles(connections_with_time: DataFrame) -> DataFrame:
    """Profiles of the number of lights per connection."""
    return month_profiles(connections_with_time, "lights", "fixed_mult")


def history_profiles(history_with_time: DataFrame, rate_wattage: DataFrame) -> DataFrame:
    """Profiles of the lamp wattage behind each rate-history row."""
    return month_profiles(attach_wattage(history_with_time, rate_wattage), "wattage", "wattage")


def greatest_gap(a: str, b: str) -> Column:
    """The greatest difference between the shares of values at or below any number, over
    two value sketches. Each is read as ``STEPS`` equally likely values."""
    steps = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    first, second = F.kll_sketch_get_quantile_bigint(a, steps), F.kll_sketch_get_quantile_bigint(b, steps)

    def upto(values: Column, x: Column) -> Column:
        return F.size(F.filter(values, lambda v: v <= x))

    return F.array_max(F.transform(F.array_union(first, second), lambda x: F.abs(upto(first, x) - upto(second, x)))) / F.lit(float(STEPS))


def monthly_drift(profiles: DataFrame) -> DataFrame:
    """Each measure and month with its counts and its drift from the month listed before;
    NULL for the first month and where either month has no values."""
    order = Window.partitionBy("measure").orderBy("month_start")
    filled = F.when(F.col("row_count") > F.col("missing"), F.col("values"))
    return (merge_profiles(profiles).withColumn("_now", filled).withColumn("_before", F.lag("_now").over(order))
            .select("measure", "month_start", "row_count", "missing", F.hll_sketch_estimate("equipment").alias("approx_equipment"),
                    F.when(F.col("_now").isNotNull() & F.col("_before").isNotNull(), greatest_gap("_now", "_before")).alias("drift")))
