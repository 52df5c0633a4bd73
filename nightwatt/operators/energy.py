"""Monthly darkness and the two tall kWh estimates.

Each in-scope asset gets one row per month of the darkness profile. The expansion is an
``explode`` of the requested months followed by an equi-join on ``month_num`` with the
monthly profile, which holds at most twelve rows and is broadcast; the asset tables are
never shuffled for it. Building one month asks for that month only, so a one-month mart
never computes the other eleven.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatt.functions.energy import rental_kwh, street_kwh
from nightwatt.functions.text import loose_key
from nightwatt.operators.rates import CONNECTION_INFO_COLUMNS
from nightwatt.schemas import STREET_SUBTYPES

MONTHS = tuple(range(1, 13))

RENTAL_TALL_COLUMNS = CONNECTION_INFO_COLUMNS + ["wattage", "month_num", "est_kwh"]
IN_SCOPE_COLUMNS = ["object_id_1", "light_number", "subtype_cd", "light_type", "date_installed",
                    "substation", "feeder", "kwh_hr", "wattage"]
STREET_TALL_COLUMNS = ["object_id_1", "light_number", "subtype_cd", "light_type", "date_installed",
                       "substation", "feeder", "wattage", "month_num", "est_kwh"]


def monthly_darkness(darkness_daily: DataFrame) -> DataFrame:
    """Exact hours of darkness per month present in the daily profile, as decimal(8,4)."""
    return (darkness_daily.groupBy("month_num")
            .agg(F.sum("darkness_hours").cast("decimal(8,4)").alias("monthly_darkness_hours")))


def _month_list(months: Iterable[int] | None) -> list[int]:
    ms = sorted({int(m) for m in (months if months is not None else MONTHS)})
    bad = [m for m in ms if m < 1 or m > 12]
    if bad:
        raise ValueError(f"months must lie in 1 to 12, got {bad}")
    return ms


def expand_months(assets: DataFrame, monthly: DataFrame, months: Iterable[int] | None = None) -> DataFrame:
    """One row per asset and per profile month among ``months`` (default all twelve).

    Months missing from the profile give no rows. The profile side is bounded: it is
    grouped by month and filtered to calendar months, so at most twelve rows are
    broadcast whatever the input size.
    """
    ms = _month_list(months)
    profile = monthly.where(F.col("month_num").isin(ms))
    return (assets
            .withColumn("month_num", F.explode(F.array(*[F.lit(m).cast("tinyint") for m in ms])))
            .join(F.broadcast(profile), "month_num"))


def wattage_lookup(rate_wattage: DataFrame, exact: bool = False) -> DataFrame:
    """Rate code key -> lamp wattage, one row per loose code.

    Codes are unique in the seed; the aggregate keeps the join from adding rows even if
    two codes differed only in case. The seed is small and left to Spark's size-checked
    broadcast, which falls back to a shuffle join if the seed ever grows past it.
    """
    return (rate_wattage.groupBy(loose_key("bill_rate", exact).alias("_rate"))
            .agg(F.max(F.struct("bill_rate", "wattage")).alias("_w"))
            .select("_rate", F.col("_w.bill_rate").alias("bill_rate"),
                    F.col("_w.wattage").alias("wattage")))


def attach_wattage(info: DataFrame, rate_wattage: DataFrame, exact: bool = False) -> DataFrame:
    """Left join of ``rate1`` to the lookup, ignoring case and trailing blanks; an
    unknown code keeps its row with NULL wattage. Actual watts, never nominal."""
    return (info.withColumn("_rate", loose_key("rate1", exact))
            .join(wattage_lookup(rate_wattage, exact).select("_rate", "wattage"), "_rate", "left")
            .drop("_rate"))


def rental_monthly_kwh(info: DataFrame, rate_wattage: DataFrame, monthly: DataFrame,
                       months: Iterable[int] | None = None, exact: bool = False) -> DataFrame:
    """Estimated kWh per active rental connection row and month.

    Twelve rows per connection row (or one per requested month). Dates are ignored:
    every connection gets full months. est_kwh = wattage x hours x lights / 1000,
    exact and rounded once; NULL when any factor is NULL.
    """
    priced = attach_wattage(info, rate_wattage, exact)
    return (expand_months(priced, monthly, months)
            .withColumn("est_kwh", rental_kwh("wattage", "monthly_darkness_hours", "fixed_mult"))
            .select(*RENTAL_TALL_COLUMNS))


def covered_lights(staged_lights: DataFrame, subtypes=STREET_SUBTYPES, exact: bool = False) -> DataFrame:
    """GIS lights the streetlight estimate covers, with all their columns."""
    keys = list(subtypes) if exact else [s.rstrip(" ").lower() for s in subtypes]
    return staged_lights.where(loose_key("subtype_cd", exact).isin(keys))


def in_scope_lights(staged_lights: DataFrame, subtypes=STREET_SUBTYPES, exact: bool = False) -> DataFrame:
    """GIS lights the streetlight estimate covers, subtype compared loosely."""
    return covered_lights(staged_lights, subtypes, exact).select(*IN_SCOPE_COLUMNS)


def street_monthly_kwh(in_scope: DataFrame, monthly: DataFrame,
                       months: Iterable[int] | None = None) -> DataFrame:
    """Estimated kWh per in-scope streetlight and month (guarded formula)."""
    return (expand_months(in_scope, monthly, months)
            .withColumn("est_kwh", street_kwh("kwh_hr", "wattage", "monthly_darkness_hours"))
            .select(*STREET_TALL_COLUMNS))
