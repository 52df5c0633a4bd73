"""Data checks of the monthly build.

Each check is one aggregate over its table, so a check costs one scan with a map-side
partial step, whatever the key skew. Error-level failures block the marts that depend
on them; warnings (NULL kWh) are reported and never block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatt.functions.text import loose_key
from nightwatt.operators.energy import expand_months

ERROR, WARN = "error", "warn"


def _status(failures, severity: str):
    fail = "fail" if severity == ERROR else "warn"
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit(fail))


def check_not_null(raw_connections: DataFrame, raw_equipment: DataFrame,
                   raw_history: DataFrame) -> DataFrame:
    """NULL counts of the four key columns the billing tables must fill."""
    def counts(df, table, cols):
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        return agg.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("failures")) for c in cols])).alias("r")).select("r.*")
    out = (counts(raw_connections, "raw_connections", ["location_id", "equipment_id"])
           .unionByName(counts(raw_equipment, "raw_equipment", ["equipment_id"]))
           .unionByName(counts(raw_history, "raw_rate_history", ["equipment_id"])))
    return out.withColumn("status", _status(F.col("failures"), ERROR))


def check_unique_equipment(raw_equipment: DataFrame) -> DataFrame:
    """Equipment keys (lower case, no trailing blanks) held by more than one row."""
    return (raw_equipment.where(F.col("equipment_id").isNotNull())
            .groupBy(loose_key("equipment_id").alias("equipment_key"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_rental_grain(rental_tall: DataFrame) -> DataFrame:
    """Repeated (location, equipment, month) keys of the tall rental estimate, text
    compared loosely and NULLs grouping together."""
    return (rental_tall.groupBy(loose_key("location_id").alias("location_key"),
                                loose_key("equipment_id").alias("equipment_key"), "month_num")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_street_grain(street_tall: DataFrame) -> DataFrame:
    """Repeated (light, month) keys of the tall streetlight estimate."""
    return (street_tall.groupBy("object_id_1", "month_num")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def rental_grain_repeats(info: DataFrame, monthly: DataFrame) -> DataFrame:
    """``check_rental_grain`` of the tall rental estimate, found before its month fan-out.

    The tall table is ``connection_info`` times the distinct months of the profile (the
    wattage lookup holds one row per code), so a (location, equipment, month) key repeats
    there exactly when its (location, equipment) repeats in ``connection_info``, once per
    profile month and as often. Only the repeated keys are expanded, so the check
    shuffles connection rows once instead of twelve times.
    """
    repeats = (info.groupBy(loose_key("location_id").alias("location_key"),
                            loose_key("equipment_id").alias("equipment_key"))
               .agg(F.count(F.lit(1)).alias("occurrences"))
               .where(F.col("occurrences") > 1))
    return (expand_months(repeats, monthly)
            .select("location_key", "equipment_key", "month_num", "occurrences"))


def street_grain_repeats(in_scope: DataFrame, monthly: DataFrame) -> DataFrame:
    """``check_street_grain`` of the tall streetlight estimate, found before its month
    fan-out (see ``rental_grain_repeats``)."""
    repeats = (in_scope.groupBy("object_id_1").agg(F.count(F.lit(1)).alias("occurrences"))
               .where(F.col("occurrences") > 1))
    return expand_months(repeats, monthly).select("object_id_1", "month_num", "occurrences")


def mart_kwh_counts(mart: DataFrame, kwh_column: str) -> DataFrame:
    """(mart_rows, null_kwh) of one mart, in one pass."""
    return mart.agg(F.count(F.lit(1)).alias("mart_rows"),
                    F.count_if(F.col(kwh_column).isNull()).alias("null_kwh"))


def check_unresolved_kwh(rental_mart: DataFrame, street_mart: DataFrame, month: int) -> DataFrame:
    """Warning counts of mart rows whose kWh could not be estimated."""
    def one(mart, population, col):
        return mart_kwh_counts(mart, col).select(
            F.lit(population).alias("population"), F.lit(month).cast("tinyint").alias("month_num"),
            "mart_rows", "null_kwh")
    out = one(rental_mart, "rental", "KWH").unionByName(one(street_mart, "street", "kWh"))
    return out.withColumn("status", F.when(F.col("null_kwh") == 0, "pass").otherwise("warn"))


#: The nine checks: number, name, table checked, severity.
CHECKS = (
    (1, "not_null location_id", "raw_connections", ERROR),
    (2, "not_null equipment_id", "raw_connections", ERROR),
    (3, "unique equipment_id", "raw_equipment", ERROR),
    (4, "not_null equipment_id", "raw_equipment", ERROR),
    (5, "not_null equipment_id", "raw_rate_history", ERROR),
    (6, "unique_combination location_id, equipment_id, month_num", "rental_monthly_kwh", ERROR),
    (7, "unique_combination object_id_1, month_num", "street_monthly_kwh", ERROR),
    (8, "not_null KWH", "rental_mart", WARN),
    (9, "not_null kWh", "street_mart", WARN),
)


def check_rows(counts: DataFrame, table: str) -> DataFrame:
    """The checks of ``table`` as rows, from a one-row frame with a count ``c<number>`` for
    each. Without a row to count, a count is 0; ``missing_table`` gives NULL instead."""
    out = counts.select(F.explode(F.array(*[
        F.struct(F.lit(number).cast("int").alias("check_id"), F.lit(name).alias("check_name"),
                 F.lit(table).alias("table_name"), F.lit(severity).alias("severity"),
                 F.coalesce(F.col(f"c{number}"), F.lit(0)).cast("bigint").alias("failures"))
        for number, name, of, severity in CHECKS if of == table])).alias("r")).select("r.*")
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass")
                          .when(F.col("severity") == ERROR, "fail").otherwise("warn"))


def missing_table(spark: SparkSession, table: str) -> DataFrame:
    """The checks of ``table`` as rows when a table that they need is not there."""
    return spark.createDataFrame(
        [(number, name, of, severity, None, "missing") for number, name, of, severity in CHECKS if of == table],
        "check_id int, check_name string, table_name string, severity string, failures bigint, status string")


def connection_checks(raw_connections: DataFrame) -> DataFrame:
    """Checks 1 and 2, in one aggregate."""
    return check_rows(raw_connections.agg(F.count_if(F.col("location_id").isNull()).alias("c1"),
                                          F.count_if(F.col("equipment_id").isNull()).alias("c2")), "raw_connections")


def equipment_checks(raw_equipment: DataFrame) -> DataFrame:
    """Checks 3 and 4, from one grouped count (the NULL key is check 4's group)."""
    return check_rows(raw_equipment.groupBy(loose_key("equipment_id").alias("_k"))
                      .agg(F.count(F.lit(1)).alias("_n"))
                      .agg(F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("c3"),
                           F.sum(F.when(F.col("_k").isNull(), F.col("_n"))).alias("c4")), "raw_equipment")


def history_checks(raw_history: DataFrame) -> DataFrame:
    """Check 5."""
    return check_rows(raw_history.agg(F.count_if(F.col("equipment_id").isNull()).alias("c5")), "raw_rate_history")


def rental_estimate_checks(info: DataFrame, monthly: DataFrame) -> DataFrame:
    """Check 6: repeated keys of the tall rental estimate (see ``rental_grain_repeats``)."""
    return check_rows(rental_grain_repeats(info, monthly).agg(F.count(F.lit(1)).alias("c6")), "rental_monthly_kwh")


def street_estimate_checks(in_scope: DataFrame, monthly: DataFrame) -> DataFrame:
    """Check 7: repeated keys of the tall streetlight estimate."""
    return check_rows(street_grain_repeats(in_scope, monthly).agg(F.count(F.lit(1)).alias("c7")), "street_monthly_kwh")


def rental_mart_checks(rows: DataFrame, kwh_column: str) -> DataFrame:
    """Check 8: rental rows of the month without an estimate."""
    return check_rows(rows.agg(F.count_if(F.col(kwh_column).isNull()).alias("c8")), "rental_mart")


def street_mart_checks(rows: DataFrame, kwh_column: str) -> DataFrame:
    """Check 9: streetlight rows of the month without an estimate."""
    return check_rows(rows.agg(F.count_if(F.col(kwh_column).isNull()).alias("c9")), "street_mart")


def gate_checks(raw_connections: DataFrame, raw_equipment: DataFrame, raw_history: DataFrame,
                info: DataFrame, in_scope: DataFrame, monthly: DataFrame,
                rental_month: DataFrame | None = None, street_month: DataFrame | None = None) -> DataFrame:
    """Checks 1 to 7, and 8 and 9 when the month's tall rows are given.

    Checks 8 and 9 count NULL estimates among ``rental_month`` and ``street_month``, the
    tall rows of the report month; a mart row's kWh is NULL exactly when its tall row's
    estimate is.
    """
    parts = [connection_checks(raw_connections), equipment_checks(raw_equipment), history_checks(raw_history),
             rental_estimate_checks(info, monthly), street_estimate_checks(in_scope, monthly)]
    if rental_month is not None and street_month is not None:
        parts += [rental_mart_checks(rental_month, "est_kwh"), street_mart_checks(street_month, "est_kwh")]
    return reduce(DataFrame.unionByName, parts)


def error_checks(raw_connections: DataFrame, raw_equipment: DataFrame, raw_history: DataFrame,
                 info: DataFrame, in_scope: DataFrame, monthly: DataFrame) -> DataFrame:
    """Checks 1 to 7, the error-level checks that gate the marts."""
    return gate_checks(raw_connections, raw_equipment, raw_history, info, in_scope, monthly)


def warning_rows(rental_null_kwh: int, street_null_kwh: int) -> list[tuple]:
    """Checks 8 and 9 from NULL counts observed while the marts were written."""
    def status(n):
        return "pass" if n == 0 else "warn"
    return [(8, "not_null KWH", "rental_mart", WARN, int(rental_null_kwh), status(rental_null_kwh)),
            (9, "not_null kWh", "street_mart", WARN, int(street_null_kwh), status(street_null_kwh))]


def quality_gate(raw_connections: DataFrame, raw_equipment: DataFrame, raw_history: DataFrame,
                 info: DataFrame, in_scope: DataFrame, monthly: DataFrame,
                 rental_month: DataFrame, street_month: DataFrame) -> DataFrame:
    """The nine checks of the monthly build, one row each.

    Unique checks count repeated values or keys (groups, not rows). Checks 1 to 7 are
    errors; 8 and 9 are warnings on the report month, given as its tall rows.
    """
    return gate_checks(raw_connections, raw_equipment, raw_history, info, in_scope, monthly,
                       rental_month, street_month)


#: Which marts each error check blocks.
BLOCKS = {1: ("rental_mart",), 2: ("rental_mart",), 3: ("rental_mart",), 4: ("rental_mart",),
          5: ("rental_mart",), 6: ("rental_mart",), 7: ("street_mart",)}


# Raw-table contract, checked on the extract before it is written -------------------------
def _rule_rows(df: DataFrame, table: str, rules) -> DataFrame:
    """``rules``: (rule, column, severity, failing-row predicate); one aggregate over ``df``."""
    agg = df.agg(*[F.count_if(pred).alias(f"r{i}") for i, (_, _, _, pred) in enumerate(rules)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                 F.lit(col).alias("column_name"), F.col(f"r{i}").cast("bigint").alias("failures"),
                 F.lit(sev).alias("severity"))
        for i, (rule, col, sev, _) in enumerate(rules)])).alias("r")).select("r.*")


def _too_long(c: str, width: int):
    return F.length(F.col(c)) > width


def check_raw_contract(connection_master: DataFrame, equipment_master: DataFrame,
                       rate_history: DataFrame) -> DataFrame:
    """Rows of the lighting extracts that break the raw tables' constraints, before any
    width cut: NULL required columns and repeated equipment (errors, the load is
    refused), and text longer than its width (warnings, the value is cut).

    The inputs are the source extracts already restricted to lighting tags, with their
    source column names.
    """
    conn = _rule_rows(connection_master, "raw_connections", [
        ("not_null", "location_id", ERROR, F.col("location").isNull()),
        ("not_null", "equipment_id", ERROR, F.col("equipment").isNull()),
        ("too_long", "location_id", WARN, _too_long("location", 32)),
        ("too_long", "equipment_id", WARN, _too_long("equipment", 32)),
        ("too_long", "connection_status", WARN, _too_long("connection_status", 32)),
    ])
    repeated = (equipment_master.where(F.col("equipment").isNotNull())
                .groupBy(loose_key("equipment").alias("_k"))
                .agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                     .cast("bigint").alias("failures")))
    eq = _rule_rows(equipment_master, "raw_equipment", [
        ("not_null", "equipment_id", ERROR, F.col("equipment").isNull()),
        ("too_long", "equipment_id", WARN, _too_long("equipment", 32)),
        ("too_long", "equip_class", WARN, _too_long("equipment_class", 64)),
    ])
    unique = repeated.select(F.lit("raw_equipment").alias("table_name"), F.lit("unique").alias("rule"),
                             F.lit("equipment_id").alias("column_name"), "failures",
                             F.lit(ERROR).alias("severity"))
    hist = _rule_rows(rate_history, "raw_rate_history", [
        ("not_null", "location_id", ERROR, F.col("um_location_id").isNull()),
        ("not_null", "equipment_id", ERROR, F.col("um_equipment_id").isNull()),
        ("not_null", "connect_seq", ERROR, F.col("um_connect_seq").isNull()),
        ("too_long", "location_id", WARN, _too_long("um_location_id", 32)),
        ("too_long", "equipment_id", WARN, _too_long("um_equipment_id", 32)),
        ("too_long", "rate1", WARN, _too_long("umtar1", 16)),
    ])
    return conn.unionByName(eq).unionByName(unique).unionByName(hist)
