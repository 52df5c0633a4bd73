"""Which billing rate was in force when, and the energy of a past year.

On any day the rate of an equipment is the highest sequence among the rate-history rows that
had been written by then and were recorded at a location where the equipment was connected
that day. Written as intervals: a history row counts from the day it was written, or from the
start of the connection if that is later, to the end of the connection. Only the days on
which the highest row can change are looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightwatt.functions.text import loose_key
from nightwatt.operators.energy import attach_wattage
from nightwatt.schemas import STILL_CONNECTED

#: Bounds of time; a connection without an end is connected to the last day.
FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"


def with_connected_days(connections: DataFrame) -> DataFrame:
    """``connections`` that were connected on some day, with the first and last one as
    ``_from`` and ``_to``. Status plays no part."""
    end, last = F.col("disconnection_date"), F.lit(LAST_DAY).cast("date")
    never_ends = end.isNull() | (end == F.lit(STILL_CONNECTED).cast("date"))
    return (connections.withColumn("_from", F.col("connection_date"))
            .withColumn("_to", F.when(never_ends, last).otherwise(end)).where("_from <= _to"))


def rate_timeline(connections: DataFrame, history_with_time: DataFrame) -> DataFrame:
    """(_eq, _since, _until, rate1): the rate in force per equipment, over all time.

    Neighbouring rows of an equipment differ in ``rate1``; NULL means no rate. Equipment
    without any usable history has no rows. History is reduced to one row per equipment and
    pair of dates before an equipment's rows meet, so a long history stays small.
    """
    pair = [loose_key("location_id").alias("_loc"), loose_key("equipment_id").alias("_eq")]
    spans = with_connected_days(connections).select(*pair, "_from", "_to").distinct()
    written = history_with_time.select(*pair, F.col("modified_at").cast("date").alias("_day"),
                                       F.struct("connect_seq", "rate1").alias("_rate"))
    counted = (written.join(spans, ["_loc", "_eq"]).where("_day <= _to")
               .groupBy("_eq", "_to", F.greatest("_from", "_day").alias("_from")).agg(F.max("_rate").alias("_rate")))
    # of the rows that end together, one that starts later matters only if it is higher
    same_end = Window.partitionBy("_eq", "_to").orderBy("_from")
    higher = (counted.withColumn("_best", F.max("_rate").over(same_end.rowsBetween(Window.unboundedPreceding, -1)))
              .where("_best IS NULL OR _rate > _best")
              .withColumn("_end", F.coalesce(F.date_sub(F.lead("_from").over(same_end), 1), "_to")))
    last = F.lit(LAST_DAY).cast("date")
    turns = higher.select("_eq", F.explode(F.array_compact(F.array(
        F.lit(FIRST_DAY).cast("date"), "_from", F.when(F.col("_to") < last, F.date_add("_to", 1))))).alias("_since")).distinct()
    in_force = (turns.join(higher.select("_eq", "_from", "_end", "_rate"), "_eq", "left")
                .groupBy("_eq", "_since")
                .agg(F.max(F.when(F.col("_since").between(F.col("_from"), F.col("_end")), F.col("_rate"))).alias("_rate"))
                .select("_eq", "_since", F.col("_rate.rate1").alias("rate1")))
    order = Window.partitionBy("_eq").orderBy("_since")
    changed = (F.row_number().over(order) == 1) | ~F.col("rate1").eqNullSafe(F.lag("rate1").over(order))
    return (in_force.withColumn("_changed", changed).where("_changed").drop("_changed")
            .withColumn("_until", F.coalesce(F.date_sub(F.lead("_since").over(order), 1), last)))


def rate_periods(connections: DataFrame, history_with_time: DataFrame) -> DataFrame:
    """Each connected connection once per period with one rate, with the period's first and
    last day as ``valid_from`` and ``valid_to`` (NULL if it never ends)."""
    timeline = rate_timeline(connections, history_with_time)
    rows = with_connected_days(connections).withColumn("_eq", loose_key("equipment_id"))
    met = rows.join(timeline, (rows["_eq"] == timeline["_eq"]) & (rows["_from"] <= timeline["_until"])
                    & (rows["_to"] >= timeline["_since"]), "left")
    end = F.least("_to", "_until")
    return met.select(*connections.columns, F.greatest("_from", "_since").alias("valid_from"),
                      F.when(end < F.lit(LAST_DAY).cast("date"), end).alias("valid_to"), "rate1")


def connection_rate_periods(connections: DataFrame, history_with_time: DataFrame) -> DataFrame:
    """For each lighting connection, which rate was in force from when to when."""
    return rate_periods(connections, history_with_time).select(
        "location_id", "equipment_id", "connection_date", "disconnection_date", "valid_from", "valid_to", "rate1")


def settle_rental_year(connections: DataFrame, history_with_time: DataFrame, rate_wattage: DataFrame,
                       darkness_daily: DataFrame, year: int) -> DataFrame:
    """Rental energy of a past year per location and month, to the day.

    Days are not expanded: a period's hours in a month are the difference of two running
    totals of the daily profile. Days that the profile lacks do not count at all. Energy is
    summed exactly and rounded once, halves away from zero.
    """
    spark = connections.sparkSession
    day = F.explode(F.sequence(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date"))).alias("_day")
    profile = darkness_daily.select(F.col("month_num").cast("int").alias("_month"), F.col("day_num").cast("int").alias("_num"), "darkness_hours")
    upto = Window.partitionBy("_month").orderBy("_day")
    # at most 366 rows: running totals within each month
    calendar = (spark.range(1).select(day).withColumn("_month", F.month("_day")).withColumn("_num", F.dayofmonth("_day"))
                .join(profile, ["_month", "_num"], "left")
                .select("_month", "_day", F.sum(F.coalesce("darkness_hours", F.lit(0))).over(upto).cast("decimal(10,4)").alias("_hours"),
                        F.count("darkness_hours").over(upto).alias("_days")))
    months = calendar.groupBy("_month").agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"))
    periods = attach_wattage(rate_periods(connections, history_with_time), rate_wattage)
    parts = (periods.join(F.broadcast(months), (F.col("valid_from") <= F.col("_last"))
                          & (F.coalesce("valid_to", F.lit(LAST_DAY).cast("date")) >= F.col("_first")))
             .withColumn("_end", F.least("_last", "valid_to")).withColumn("_before", F.date_sub(F.greatest("_first", "valid_from"), 1)))
    ends = calendar.select(F.col("_day").alias("_end"), F.col("_hours").alias("_hours_to"), F.col("_days").alias("_days_to"))
    starts = calendar.select("_month", F.col("_day").alias("_before"), F.col("_hours").alias("_hours_from"), F.col("_days").alias("_days_from"))
    parts = (parts.join(F.broadcast(ends), "_end").join(F.broadcast(starts), ["_month", "_before"], "left")
             .withColumn("_days", F.col("_days_to") - F.coalesce("_days_from", F.lit(0)))
             .withColumn("_hours", F.col("_hours_to") - F.coalesce("_hours_from", F.lit(0))).where("_days > 0"))
    milli_kwh = (F.col("wattage").cast("decimal(10,0)") * F.col("_hours").cast("decimal(10,4)")
                 * F.col("fixed_mult").cast("decimal(10,0)"))
    return (parts.withColumn("_energy", milli_kwh)
            .groupBy(loose_key("location_id").alias("location_key"), F.col("_month").cast("tinyint").alias("month_num"))
            .agg(F.sum("_days").alias("connection_days"),
                 F.sum(F.when(F.col("_energy").isNull(), F.col("_days")).otherwise(0)).alias("unresolved_days"),
                 F.round(F.sum("_energy"), -3).cast("decimal(38,0)").alias("_total"))
            .select("location_key", "month_num", "connection_days", "unresolved_days", F.expr("_total div 1000").alias("kwh")))
