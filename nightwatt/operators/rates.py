"""Active connections and current rate resolution.

The current rate is chosen per equipment, not per connection: rate history is first
restricted to rows recorded at an active (location, equipment) pair, then all of an
equipment's remaining rows compete together and the highest sequence wins. Equipment
active at two locations therefore gets one rate at both, and a newer rate recorded at
an old, inactive location is ignored.

Keys are compared loosely (lower case, no trailing blanks); outputs keep the original
text. Every step takes ``exact=True`` to compare text as stored instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatt.functions.text import loose_equals, loose_key
from nightwatt.schemas import ACTIVE_STATUS

RAW_CONNECTION_COLUMNS = ["location_id", "equipment_id", "connection_date",
                          "disconnection_date", "connection_status", "fixed_mult"]
RATE_HISTORY_COLUMNS = ["location_id", "equipment_id", "connect_seq", "rate1"]
CONNECTION_INFO_COLUMNS = ["location_id", "equipment_id", "connection_date",
                           "disconnection_date", "fixed_mult", "rate1", "equip_class"]


def active_connections(raw_connections: DataFrame, status: str = ACTIVE_STATUS,
                       exact: bool = False) -> DataFrame:
    """Connections billed now: status 'Active' ignoring case and trailing blanks
    (``exact=True`` compares the text as it is). Dates play no part."""
    return raw_connections.where(loose_equals("connection_status", status, exact))


def scope_rate_history(raw_history: DataFrame, active: DataFrame, exact: bool = False) -> DataFrame:
    """History rows recorded at an active connection of the same equipment.

    A left semi join on the loose (location, equipment) pair: a row is kept once however
    many active connections it matches, and repeated history rows stay repeated.
    """
    pairs = active.select(loose_key("location_id", exact).alias("_loc"),
                          loose_key("equipment_id", exact).alias("_eq"))
    hist = (raw_history.withColumn("_loc", loose_key("location_id", exact))
            .withColumn("_eq", loose_key("equipment_id", exact)))
    cols = [c for c in raw_history.columns]
    return hist.join(pairs, ["_loc", "_eq"], "left_semi").select(*cols)


def latest_rate(history: DataFrame, exact: bool = False) -> DataFrame:
    """Top row per equipment key by (connect_seq, rate1).

    Expressed as ``max(struct(connect_seq, rate1))`` per key, a hash aggregate with a
    map-side partial step, so a hot equipment key is reduced to one row per partition
    before the shuffle. Among rows tied on the highest sequence the greatest code in
    code-point order wins and NULL loses to any code.
    """
    return (history.groupBy(loose_key("equipment_id", exact).alias("equipment_key"))
            .agg(F.max(F.struct("connect_seq", "rate1")).alias("_top"))
            .select("equipment_key",
                    F.col("_top.connect_seq").alias("connect_seq"),
                    F.col("_top.rate1").alias("rate1")))


def current_rate(raw_history: DataFrame, active: DataFrame, exact: bool = False) -> DataFrame:
    """Each active lighting equipment's current rate: (equipment_key, connect_seq, rate1)."""
    return latest_rate(scope_rate_history(raw_history, active, exact), exact)


def equipment_lookup(raw_equipment: DataFrame, exact: bool = False) -> DataFrame:
    """One class per loose equipment key.

    The raw equipment table is unique on that key when it passed its load contract;
    taking the greatest class per key keeps the later lookup from adding rows even on
    input that did not. The aggregate is partitioned on the join key, so the join that
    follows needs no further shuffle of this side.
    """
    return (raw_equipment.groupBy(loose_key("equipment_id", exact).alias("_eq"))
            .agg(F.max("equip_class").alias("equip_class")))


def connection_info(active: DataFrame, raw_equipment: DataFrame, current: DataFrame,
                    exact: bool = False) -> DataFrame:
    """Active connections with their equipment's current rate code and class.

    Two left joins on the loose equipment key; no row is added or lost. Both joins
    share one hash partitioning of the active side.
    """
    rates = current.select(F.col("equipment_key").alias("_eq"), "rate1")
    return (active.withColumn("_eq", loose_key("equipment_id", exact))
            .join(rates, "_eq", "left")
            .join(equipment_lookup(raw_equipment, exact), "_eq", "left")
            .select(*CONNECTION_INFO_COLUMNS))


def build_connection_info(raw_connections: DataFrame, raw_equipment: DataFrame,
                          raw_history: DataFrame) -> DataFrame:
    """connection_info straight from the three raw billing tables."""
    active = active_connections(raw_connections)
    return connection_info(active, raw_equipment, current_rate(raw_history, active))


def current_rate_as_of(raw_history_with_time: DataFrame, active: DataFrame, cutoff) -> DataFrame:
    """The current rate as the history stood at ``cutoff``: only rows written
    (``modified_at``) at or before it take part; active connections are today's."""
    cut_ts = F.lit(cutoff).cast("timestamp_ntz")
    hist = raw_history_with_time.where(F.col("modified_at") <= cut_ts).select(*RATE_HISTORY_COLUMNS)
    return current_rate(hist, active)


def current_rate_changes(raw_history_with_time: DataFrame, active: DataFrame,
                         before, after) -> DataFrame:
    """Equipment whose current rate differs between two cutoffs.

    Both states come from one pass: each scoped row is aggregated twice, once when
    written by ``before`` and once when written by ``after``; a NULL differs from any
    code but not from another NULL.
    """
    t1, t2 = F.lit(before).cast("timestamp_ntz"), F.lit(after).cast("timestamp_ntz")
    scoped = scope_rate_history(raw_history_with_time, active)
    top = F.struct("connect_seq", "rate1")
    states = (scoped.groupBy(loose_key("equipment_id").alias("equipment_key"))
              .agg(F.max(F.when(F.col("modified_at") <= t1, top)).alias("_b"),
                   F.max(F.when(F.col("modified_at") <= t2, top)).alias("_a")))
    return (states.where(F.col("_b").isNotNull() | F.col("_a").isNotNull())
            .select("equipment_key", F.col("_b.rate1").alias("rate_before"),
                    F.col("_a.rate1").alias("rate_after"))
            .where(~F.col("rate_before").eqNullSafe(F.col("rate_after"))))
