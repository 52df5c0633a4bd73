"""Reports for billing, asset and tariff audits.

All are aggregates or joins over the model's tables. Grouped counts use Spark's
partial aggregation, so a location or equipment that holds a large share of all rows is
reduced on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from nightwatt.functions.layout import account_number
from nightwatt.functions.text import is_lighting_tag, loose_equals, loose_key, upper_key
from nightwatt.operators.energy import wattage_lookup
from nightwatt.operators.rates import latest_rate
from nightwatt.schemas import ACTIVE_STATUS, RENTAL_SUBTYPE, STILL_CONNECTED


def _sum0(c):
    """Sum of non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


# billing connections --------------------------------------------------------------------
def light_count_by_location(active: DataFrame) -> DataFrame:
    """Per location: connection rows, distinct equipment (loose) and lights billed."""
    return (active.groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("connections"),
                 F.count_distinct(loose_key("equipment_id")).alias("equipment"),
                 F.sum("fixed_mult").cast("bigint").alias("lights"),
                 F.count_if(F.col("fixed_mult").isNull()).alias("null_lights")))


def status_variants(raw_connections: DataFrame) -> DataFrame:
    """Each distinct status text, its rows and equipment, and whether it counts as Active."""
    return (raw_connections.groupBy("connection_status")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(loose_key("equipment_id")).alias("equipment"))
            .withColumn("treated_active", loose_equals("connection_status", ACTIVE_STATUS))
            .withColumn("exact_active",
                        F.coalesce(F.col("connection_status") == F.lit(ACTIVE_STATUS), F.lit(False))))


def connection_date_anomalies(raw_connections: DataFrame) -> DataFrame:
    """One row per connection row and date anomaly it shows (no shuffle: each row's
    anomalies are listed in an array and exploded)."""
    start, end = F.col("connection_date"), F.col("disconnection_date")
    open_end = end.isNull() | (end == F.lit(STILL_CONNECTED).cast("date"))
    active = loose_equals("connection_status", ACTIVE_STATUS)
    flags = F.array(
        F.when(start.isNotNull() & end.isNotNull() & ~open_end & (end < start), F.lit("ends_before_start")),
        F.when(active & ~open_end, F.lit("active_with_end")),
        F.when(~active & F.col("connection_status").isNotNull() & open_end, F.lit("closed_without_end")),
        F.when(start.isNull(), F.lit("missing_start")),
    )
    return (raw_connections
            .select("location_id", "equipment_id", "connection_status", "connection_date",
                    "disconnection_date", F.explode(F.array_compact(flags)).alias("anomaly")))


def connections_without_class(active: DataFrame, raw_equipment: DataFrame) -> DataFrame:
    """Active connections whose equipment has no row in the equipment table."""
    keys = raw_equipment.select(loose_key("equipment_id").alias("_eq"))
    return (active.withColumn("_eq", loose_key("equipment_id"))
            .join(keys, "_eq", "left_anti")
            .select("location_id", "equipment_id", "connection_status", "fixed_mult"))


def unconnected_equipment(raw_equipment: DataFrame, raw_connections: DataFrame) -> DataFrame:
    """Equipment on record that never had a connection of any status."""
    keys = raw_connections.select(loose_key("equipment_id").alias("_eq"))
    return (raw_equipment.withColumn("_eq", loose_key("equipment_id"))
            .join(keys, "_eq", "left_anti").select("equipment_id", "equip_class"))


def equipment_location_history(raw_connections: DataFrame) -> DataFrame:
    """Per equipment: rows, the distinct locations in order of first connection (NULL
    dates last, ties by location id), and whether any row is Active.

    Rows are first reduced to one per (equipment, location), so the list built per
    equipment holds each of its locations once.
    """
    eq = loose_key("equipment_id").alias("equipment_key")
    per_loc = (raw_connections.groupBy(eq, "location_id")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("connection_date").alias("_first"),
                    F.max(loose_equals("connection_status", ACTIVE_STATUS).cast("int")).alias("_act")))
    order = F.struct(F.col("_first").isNull().alias("_nulls_last"), F.col("_first"), F.col("location_id"))
    return (per_loc.groupBy("equipment_key")
            .agg(F.sum("_n").alias("connections"),
                 F.sort_array(F.collect_list(order)).alias("_locs"),
                 (F.max("_act") == 1).alias("active_now"))
            .select("equipment_key", "connections",
                    F.transform("_locs", lambda s: s["location_id"]).alias("locations"),
                    "active_now"))


# energy ------------------------------------------------------------------------------
def annual_rental_kwh(rental_tall: DataFrame) -> DataFrame:
    """Whole-year kWh per (location, equipment), with unresolved month rows."""
    return (rental_tall.groupBy("location_id", "equipment_id")
            .agg(F.count(F.lit(1)).alias("tall_rows"),
                 F.sum("est_kwh").cast("bigint").alias("annual_kwh"),
                 F.count_if(F.col("est_kwh").isNull()).alias("unresolved_rows")))


def annual_street_kwh(street_tall: DataFrame) -> DataFrame:
    """Whole-year kWh per streetlight keyed by its importer account number."""
    return (street_tall.groupBy("object_id_1", "light_number")
            .agg(F.sum("est_kwh").cast("bigint").alias("annual_kwh"))
            .select("object_id_1", account_number("light_number", "object_id_1").alias("account_number"),
                    "annual_kwh"))


def kwh_by_rate_month(rental_tall: DataFrame, rate_wattage: DataFrame) -> DataFrame:
    """Rental connections, lights and kWh per known rate code and month; unknown and
    NULL codes form one NULL group."""
    codes = wattage_lookup(rate_wattage).select("_rate", "bill_rate")
    return (rental_tall.withColumn("_rate", loose_key("rate1"))
            .join(codes, "_rate", "left")
            .groupBy("bill_rate", "month_num")
            .agg(F.count(F.lit(1)).alias("connections"), _sum0("fixed_mult").alias("lights"),
                 _sum0("est_kwh").alias("total_kwh")))


def kwh_by_circuit_month(street_tall: DataFrame) -> DataFrame:
    """Streetlight counts and kWh per substation, feeder and month."""
    return (street_tall.groupBy("substation", "feeder", "month_num")
            .agg(F.count(F.lit(1)).alias("lights"), F.count("est_kwh").alias("resolved"),
                 _sum0("est_kwh").alias("total_kwh")))


def kwh_by_equipment_class(rental_tall: DataFrame) -> DataFrame:
    """Rental kWh per equipment class as the importer shows it (first 50 characters)."""
    return (rental_tall.groupBy(F.substring("equip_class", 1, 50).alias("equip_class_50"), "month_num")
            .agg(F.count(F.lit(1)).alias("connections"), _sum0("est_kwh").alias("total_kwh")))


def fleet_monthly_totals(rental_tall: DataFrame, street_tall: DataFrame) -> DataFrame:
    """Assets, resolved estimates and kWh per population and month."""
    def totals(df, population):
        return (df.groupBy("month_num")
                .agg(F.count(F.lit(1)).alias("assets"), F.count("est_kwh").alias("resolved"),
                     _sum0("est_kwh").alias("total_kwh"))
                .select(F.lit(population).alias("population"), "month_num", "assets",
                        "resolved", "total_kwh"))
    return totals(rental_tall, "rental").unionByName(totals(street_tall, "street"))


def top_locations_by_kwh(rental_tall: DataFrame, month: int, top: int = 20) -> DataFrame:
    """The ``top`` locations by rental kWh in a month, ties by location id.

    ``orderBy`` followed by ``limit`` runs as a per-partition top-k merged once, so
    no full sort of the locations is needed.
    """
    ranked = (rental_tall.where(F.col("month_num") == F.lit(month).cast("tinyint"))
              .groupBy("location_id")
              .agg(F.count(F.lit(1)).alias("connections"), _sum0("est_kwh").alias("total_kwh"))
              .orderBy(F.col("total_kwh").desc(), F.col("location_id").asc())
              .limit(top))
    w = Window.orderBy(F.col("total_kwh").desc(), F.col("location_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "location_id", "connections", "total_kwh")


def unresolved_rental_causes(active: DataFrame, current: DataFrame, rate_wattage: DataFrame) -> DataFrame:
    """Why an active rental connection has no kWh estimate: the first of no_history,
    null_rate, unknown_rate and null_lights that applies."""
    rates = current.select(F.col("equipment_key").alias("_eq"), "rate1", "connect_seq")
    known = wattage_lookup(rate_wattage).select("_rate", F.lit(True).alias("_known"))
    rows = (active.withColumn("_eq", loose_key("equipment_id"))
            .join(rates, "_eq", "left")
            .withColumn("_rate", loose_key("rate1"))
            .join(known, "_rate", "left"))
    cause = (F.when(F.col("connect_seq").isNull(), "no_history")
             .when(F.col("rate1").isNull(), "null_rate")
             .when(F.col("_known").isNull(), "unknown_rate")
             .when(F.col("fixed_mult").isNull(), "null_lights"))
    return (rows.withColumn("cause", cause).where(F.col("cause").isNotNull())
            .select("location_id", "equipment_id", "rate1", "fixed_mult", "cause"))


def _unresolved_street():
    k, w = F.col("kwh_hr"), F.col("wattage")
    return ~F.coalesce((k > 0) & (k <= 1), F.lit(False)) & ~F.coalesce(w > 0, F.lit(False))


def unresolved_street_causes(in_scope: DataFrame) -> DataFrame:
    """Why an in-scope streetlight has no kWh estimate, for each of its two fields."""
    k, w = F.col("kwh_hr"), F.col("wattage")
    return (in_scope.where(_unresolved_street())
            .select("object_id_1", "kwh_hr", "wattage",
                    F.when(k.isNull(), "null").when(k <= 0, "not_positive")
                    .when(k > 1, "above_one").alias("kwh_hr_issue"),
                    F.when(w.isNull(), "null").when(w <= 0, "not_positive").alias("wattage_issue")))


# rates --------------------------------------------------------------------------------
def shared_equipment_report(active: DataFrame, current: DataFrame) -> DataFrame:
    """Equipment active at two or more locations, and the one rate all of them get."""
    shared = (active.groupBy(loose_key("equipment_id").alias("equipment_key"))
              .agg(F.count_distinct(loose_key("location_id")).alias("active_locations"))
              .where(F.col("active_locations") >= 2))
    return (shared.join(current, "equipment_key", "left")
            .select("equipment_key", "active_locations", F.col("rate1").alias("current_rate"),
                    F.col("connect_seq").alias("rate_seq")))


def stale_rate_report(active: DataFrame, raw_history: DataFrame, current: DataFrame) -> DataFrame:
    """Active equipment whose newest history row lies at a location where it is not
    active, so its current rate comes from an older row (or there is none)."""
    active_keys = active.select(loose_key("equipment_id").alias("equipment_key"))
    top_all = latest_rate(raw_history).join(active_keys, "equipment_key", "left_semi")
    cur = current.select("equipment_key", F.col("connect_seq").alias("top_seq_scoped"),
                         F.col("rate1").alias("current_rate"))
    return (top_all.join(cur, "equipment_key", "left")
            .where(F.col("top_seq_scoped").isNull() | (F.col("top_seq_scoped") < F.col("connect_seq")))
            .select("equipment_key", F.col("connect_seq").alias("top_seq_all"),
                    F.col("rate1").alias("top_rate_all"), "top_seq_scoped", "current_rate"))


def rate_tie_report(scoped: DataFrame, current: DataFrame) -> DataFrame:
    """Equipment whose newest in-scope sequence carries two or more distinct codes
    (NULL counting as one), where the current rate rests on the tie-break."""
    cur = current.select("equipment_key", "connect_seq", F.col("rate1").alias("chosen_rate"))
    tied = (scoped.withColumn("equipment_key", loose_key("equipment_id"))
            .join(cur, ["equipment_key", "connect_seq"], "left_semi"))
    counts = (tied.groupBy("equipment_key")
              .agg((F.count_distinct("rate1") + F.max(F.col("rate1").isNull().cast("int")))
                   .alias("distinct_codes"))
              .where(F.col("distinct_codes") >= 2))
    return (counts.join(cur, "equipment_key")
            .select("equipment_key", "connect_seq", F.col("distinct_codes").cast("bigint"),
                    "chosen_rate"))


#: Width, in microseconds, of the time buckets that split an equipment's history in
#: ``late_rate_entries`` (one day).
LATE_BUCKET_MICROS = 86_400_000_000


def _wall_clock_micros(c: str):
    """Microseconds of a timestamp without time zone since 1970-01-01 00:00, from its own
    fields (date, hour, minute, fractional second), so no time zone enters and the order
    of the values holds whatever the session's zone."""
    col = F.col(c)
    return (F.unix_date(col.cast("date")).cast("bigint") * F.lit(86_400_000_000)
            + F.hour(col).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(col).cast("bigint") * F.lit(60_000_000)
            + (F.date_part(F.lit("SECOND"), col) * F.lit(1_000_000)).cast("bigint"))


def late_rate_entries(rate_history: DataFrame) -> DataFrame:
    """Lighting history rows written after a higher sequence of the same equipment.

    A row (s, t) is late when some row of its equipment has s' > s and t' < t;
    ``overtaken_by`` is the highest such s'. That is the running maximum of sequence
    over strictly earlier writes, so no pairs are formed. To keep an equipment with a
    very long history from landing in one task, the running maximum is taken in two
    levels: per (equipment, day) bucket, and across the buckets of an equipment.
    """
    rows = (rate_history.where(is_lighting_tag("um_equipment_id"))
            .withColumn("_eq", loose_key("um_equipment_id"))
            .withColumn("_t", _wall_clock_micros("modified_at"))
            .withColumn("_b", F.floor(F.col("_t") / F.lit(LATE_BUCKET_MICROS))))
    by_bucket = (rows.groupBy("_eq", "_b").agg(F.max("um_connect_seq").alias("_bmax")))
    before = by_bucket.select(
        "_eq", "_b",
        F.max("_bmax").over(Window.partitionBy("_eq").orderBy("_b")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    within = F.max("um_connect_seq").over(
        Window.partitionBy("_eq", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1))
    out = (rows.withColumn("_within", within)
           .join(before, ["_eq", "_b"])
           .withColumn("overtaken_by", F.greatest("_within", "_prior")))
    return (out.where(F.col("overtaken_by") > F.col("um_connect_seq"))
            .select("um_location_id", "um_equipment_id", "um_connect_seq", "umtar1",
                    "modified_at", F.col("overtaken_by").cast("int")))


def rate_code_coverage(raw_history: DataFrame, rate_wattage: DataFrame) -> DataFrame:
    """Every rate code of the history (upper case, no trailing blanks), its rows and
    spellings, and whether the wattage lookup knows it."""
    codes = (raw_history.groupBy(upper_key("rate1").alias("code_key"))
             .agg(F.count(F.lit(1)).alias("history_rows"),
                  F.count_distinct("rate1").alias("spellings")))
    known = wattage_lookup(rate_wattage).select("_rate", "wattage", F.lit(True).alias("_hit"))
    return (codes.withColumn("_rate", F.lower("code_key"))
            .join(known, "_rate", "left")
            .select("code_key", "history_rows", "spellings",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("known"), "wattage"))


def rate_wattage_family_mismatch(rate_wattage: DataFrame) -> DataFrame:
    """Rate families whose codes disagree on lamp wattage."""
    return (rate_wattage.groupBy("es_rate")
            .agg(F.count(F.lit(1)).alias("codes"), F.count_distinct("wattage").alias("_n"),
                 F.min("wattage").alias("min_wattage"), F.max("wattage").alias("max_wattage"))
            .where(F.col("_n") >= 2).drop("_n"))


# GIS --------------------------------------------------------------------------------
def miskeyed_kwh_hr_report(in_scope: DataFrame) -> DataFrame:
    """In-scope lights whose kWh-per-hour field holds a wattage (above 1)."""
    k = F.col("kwh_hr")
    return (in_scope.where(k > 1)
            .select("object_id_1", "kwh_hr", "wattage",
                    F.coalesce(k == F.col("wattage").cast("double"), F.lit(False)).alias("equals_wattage"),
                    F.when(k <= 1000, k / F.lit(1000.0)).alias("suggested_kwh_hr")))


def rental_inventory_reconciliation(staged_lights: DataFrame, active: DataFrame) -> DataFrame:
    """GIS rental lights against lights billed on active connections, in one row.

    Both sides are stacked and summed in a single global aggregate (no join).
    """
    gis = staged_lights.select(
        loose_equals("subtype_cd", RENTAL_SUBTYPE).cast("bigint").alias("_gis"),
        F.lit(0).cast("bigint").alias("_conn"), F.lit(None).cast("bigint").alias("_lights"))
    billed = active.select(F.lit(0).cast("bigint").alias("_gis"), F.lit(1).cast("bigint").alias("_conn"),
                           F.col("fixed_mult").cast("bigint").alias("_lights"))
    totals = gis.unionByName(billed).agg(
        _sum0("_gis").alias("gis_rental_lights"), _sum0("_conn").alias("active_connections"),
        _sum0("_lights").alias("billed_lights"))
    return totals.withColumn("difference", F.col("billed_lights") - F.col("gis_rental_lights"))


def kwh_by_light_type_month(street_tall: DataFrame) -> DataFrame:
    """Streetlight counts and kWh per lamp technology and month, to follow lamp
    conversions (e.g. to LED). Lamp types compare ignoring case and surrounding blanks
    (``LED``, ``led`` and ``LED `` are one type); NULL is its own group."""
    return (street_tall.groupBy(F.upper(F.trim("light_type")).alias("lamp_type"), "month_num")
            .agg(F.count(F.lit(1)).alias("lights"), F.count("est_kwh").alias("resolved"),
                 _sum0("est_kwh").alias("total_kwh")))
