"""Validation of the daily darkness profile before any estimate uses it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days per month of a non-leap year (the profile has no 29 February).
DAYS_IN_MONTH = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def darkness_profile_check(darkness_daily: DataFrame) -> DataFrame:
    """One row per calendar month, present in the profile or not.

    A month is ok when it has exactly its number of days, the day numbers are 1 to that
    number with none twice, and every value lies in 0 to 24 hours. The calendar of
    twelve months is generated from the aggregate itself (an ``explode`` over one row),
    and the per-month figures are gathered into one row the same way, so no join is
    needed.
    """
    expected = F.array(*[F.lit(d) for d in DAYS_IN_MONTH])
    per_month = (darkness_daily.groupBy("month_num")
                 .agg(F.count(F.lit(1)).alias("days"),
                      F.min("darkness_hours").alias("min_hours"),
                      F.max("darkness_hours").alias("max_hours"),
                      F.count_distinct("day_num").alias("_distinct_days"),
                      F.min("day_num").alias("_min_day"), F.max("day_num").alias("_max_day"),
                      F.count_if(F.col("darkness_hours").isNull()
                                 | (F.col("darkness_hours") < 0) | (F.col("darkness_hours") > 24)).alias("_bad"),
                      F.count_if(F.col("day_num").isNull()).alias("_null_days")))
    gathered = per_month.agg(F.collect_list(F.struct("*")).alias("_m"))
    months = gathered.select(F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_mn"), "_m")
    found = F.get(F.filter("_m", lambda s: s["month_num"] == F.col("_mn")), F.lit(0))
    exp_days = F.element_at(expected, F.col("_mn"))
    days = F.coalesce(found["days"], F.lit(0)).cast("bigint")
    ok = (F.coalesce(days == exp_days, F.lit(False))
          & F.coalesce(found["_distinct_days"] == exp_days, F.lit(False))
          & F.coalesce(found["_min_day"] == 1, F.lit(False))
          & F.coalesce(found["_max_day"] == exp_days, F.lit(False))
          & F.coalesce(found["_bad"] == 0, F.lit(False))
          & F.coalesce(found["_null_days"] == 0, F.lit(False)))
    return months.select(F.col("_mn").cast("tinyint").alias("month_num"),
                         exp_days.cast("int").alias("expected_days"), days.alias("days"),
                         found["min_hours"].alias("min_hours"), found["max_hours"].alias("max_hours"),
                         ok.alias("ok"))
