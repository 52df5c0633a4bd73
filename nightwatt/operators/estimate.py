"""Filling unknown lamp wattages and rate codes from similar assets.

Both estimators are back-off lookup models learned with grouped counts: for each level
of feature keys, from most to least specific, the most common label among training rows
with those keys. A row is predicted from the most specific level whose keys it shares
with at least ``min_support`` training rows; the last level has no keys and always
answers.

All levels are handled at once. Each row is expanded to one (level, key) pair per
level, where the key is a struct of every feature with the features the level does not
use set to NULL (NULL feature values stay values of their own: struct keys compare NULL
fields as equal). Training is then two aggregates, label counts per (level, key) and the
top label per (level, key), each with a map-side partial step; prediction is one join on
(level, key) and one aggregate keeping the lowest level that answered. The keyless
level is a single row and enters as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatt.functions.energy import round_half_away
from nightwatt.functions.text import loose_key
from nightwatt.operators.energy import expand_months, wattage_lookup


def _norm(c: str):
    """Text feature ignoring case and surrounding blanks; NULL stays a value of its own."""
    return F.lower(F.trim(F.col(c)))


def _features(levels: Sequence[Sequence[str]]) -> list[str]:
    seen = []
    for keys in levels:
        for k in keys:
            if k not in seen:
                seen.append(k)
    return seen


def _level_keys(df: DataFrame, levels: Sequence[Sequence[str]]):
    """An array of struct(level, key) over the keyed levels of each row."""
    feats = _features(levels)
    types = dict(df.dtypes)
    entries = []
    for i, keys in enumerate(levels):
        if not keys:
            continue
        key = F.struct(*[(F.col(f) if f in keys else F.lit(None).cast(types[f])).alias(f) for f in feats])
        entries.append(F.struct(F.lit(i).alias("level"), key.alias("key")))
    return F.explode(F.array(*entries))


def _mode(label: str, numeric: bool):
    """Order key for the most common label: count first, then the smaller number or the
    greater text."""
    tie = (-F.col(label)) if numeric else F.col(label)
    return F.struct(F.col("_c"), tie.alias("_tie"), F.col(label).alias("_v"))


class BackoffModel:
    """A fitted back-off model: the top label per (level, key), and the fallback label."""

    def __init__(self, levels, table: DataFrame, fallback: DataFrame):
        self.levels = [tuple(k) for k in levels]
        self.table = table
        self.fallback = fallback


def fit_backoff(train: DataFrame, levels: Sequence[Sequence[str]], label: str,
                min_support: int = 1) -> BackoffModel:
    """Fit all levels from labelled rows (labels must not be NULL)."""
    numeric = train.schema[label].dataType.typeName() in ("integer", "long", "short", "byte")
    rows = train.where(F.col(label).isNotNull())
    counts = (rows.select(_level_keys(rows, levels).alias("_lk"), label)
              .groupBy(F.col("_lk.level").alias("level"), F.col("_lk.key").alias("key"), label)
              .agg(F.count(F.lit(1)).alias("_c")))
    table = (counts.groupBy("level", "key")
             .agg(F.max(_mode(label, numeric)).alias("_m"), F.sum("_c").alias("_support"))
             .where(F.col("_support") >= min_support)
             .select("level", "key", F.col("_m._v").alias("prediction")))
    fallback = (rows.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
                .agg(F.max(_mode(label, numeric)).alias("_m"))
                .select(F.col("_m._v").alias("prediction")))
    return BackoffModel(levels, table, fallback)


def predict_backoff(rows: DataFrame, model: BackoffModel, out: str) -> DataFrame:
    """``rows`` with ``out`` (the prediction) and ``<out>_level`` (the level that gave it).

    A prediction depends on the features only, so each distinct feature tuple is
    answered once and joined back to its rows on the tuple.
    """
    feats = _features(model.levels)
    last = len(model.levels) - 1
    tuples = (rows.select(F.struct(*feats).alias("_fk")).distinct()
              .select("_fk", *[F.col(f"_fk.{f}").alias(f) for f in feats]))
    hits = (tuples.select("_fk", _level_keys(tuples, model.levels).alias("_lk"))
            .select("_fk", F.col("_lk.level").alias("level"), F.col("_lk.key").alias("key"))
            .join(model.table, ["level", "key"])
            .groupBy("_fk")
            .agg(F.min(F.struct("level", "prediction")).alias("_best")))
    fallback = model.fallback.select("prediction").scalar()
    return (rows.withColumn("_fk", F.struct(*feats))
            .join(hits, "_fk", "left")
            .withColumn(out, F.coalesce(F.col("_best.prediction"), fallback))
            .withColumn(f"{out}_level", F.coalesce(F.col("_best.level"), F.lit(last)))
            .drop("_best", "_fk"))


# lamp wattage of streetlights ------------------------------------------------------------
#: Back-off levels for lamp wattage, most specific first.
WATTAGE_LEVELS = (
    ("f_light_type", "f_subtype", "f_manufacturer", "f_model", "lumens"),
    ("f_light_type", "f_manufacturer", "f_model", "lumens"),
    ("f_light_type", "lumens"),
    ("f_manufacturer", "f_model", "lumens"),
    ("f_light_type", "f_manufacturer", "f_model"),
    ("f_light_type", "f_subtype"),
    ("f_light_type",),
    (),
)


def wattage_features(staged_lights: DataFrame, *carried: str) -> DataFrame:
    """GIS attributes used to learn wattage, per light, and the columns ``carried`` along."""
    return staged_lights.select(
        "object_id_1", _norm("light_type").alias("f_light_type"), _norm("subtype_cd").alias("f_subtype"),
        _norm("manufacturer").alias("f_manufacturer"), _norm("model").alias("f_model"), "lumens", *carried)


def fit_wattage(train_lights: DataFrame, min_support: int = 2) -> BackoffModel:
    """Learn wattage from in-scope lights with a known, positive wattage.

    ``train_lights``: feature rows (see ``wattage_features``) with a ``wattage`` label.
    """
    return fit_backoff(train_lights, WATTAGE_LEVELS, "wattage", min_support)


def predict_wattage(features: DataFrame, model: BackoffModel) -> DataFrame:
    return predict_backoff(features, model, "predicted_wattage")


def impute_missing_wattage(covered: DataFrame, monthly: DataFrame, min_support: int = 2) -> DataFrame:
    """Predicted wattage and imputed annual kWh for in-scope lights with no estimate.

    Lights whose kWh cannot be estimated (no valid kwh_hr and no positive wattage) get
    the wattage learned from labelled in-scope lights; the annual figure sums twelve
    monthly values of wattage x hours / 1000, each rounded, halves away from zero.
    ``covered`` holds the in-scope lights with all their GIS columns.
    """
    lights = wattage_features(covered, "kwh_hr", "wattage")
    model = fit_wattage(lights.where(F.col("wattage") > 0), min_support)
    k, w = F.col("kwh_hr"), F.col("wattage")
    unresolved = ~F.coalesce((k > 0) & (k <= 1), F.lit(False)) & ~F.coalesce(w > 0, F.lit(False))
    predicted = predict_wattage(lights.where(unresolved), model).select("object_id_1", "predicted_wattage")
    monthly_kwh = expand_months(predicted, monthly).withColumn(
        "_kwh", round_half_away(F.col("predicted_wattage").cast("decimal(10,0)")
                                * F.col("monthly_darkness_hours") / F.lit(1000)))
    return (monthly_kwh.groupBy("object_id_1", "predicted_wattage")
            .agg(F.sum("_kwh").cast("bigint").alias("annual_kwh_imputed"))
            .select("object_id_1", F.col("predicted_wattage").cast("int"), "annual_kwh_imputed"))


# rate codes of rental connections ----------------------------------------------------------
#: Back-off levels for a connection's rate code, most specific first.
RATE_LEVELS = (
    ("f_location", "f_class", "fixed_mult"),
    ("f_location", "f_class"),
    ("f_location",),
    ("f_class", "fixed_mult"),
    ("f_class",),
    (),
)


def rate_features(info: DataFrame) -> DataFrame:
    return info.withColumn("f_location", loose_key("location_id")).withColumn("f_class", _norm("equip_class"))


def predict_missing_rate(info: DataFrame, rate_wattage: DataFrame, min_support: int = 2) -> DataFrame:
    """A likely rate code for active connections whose current rate is missing or unknown.

    Trained on active connections whose rate code is known to the wattage lookup: the
    most common known code among connections at the same location and of the same
    equipment class, backing off to the location, then the class, then all connections.
    The predicted wattage is that code's.
    """
    lookup = wattage_lookup(rate_wattage)
    rows = rate_features(info).withColumn("_rate", loose_key("rate1")).join(lookup, "_rate", "left")
    train = rows.where(F.col("bill_rate").isNotNull())
    model = fit_backoff(train, RATE_LEVELS, "bill_rate", min_support)
    targets = rows.where(F.col("bill_rate").isNull()).drop("bill_rate", "wattage", "_rate")
    predicted = predict_backoff(targets, model, "predicted_rate")
    watts = lookup.select(F.col("bill_rate").alias("predicted_rate"), F.col("wattage").alias("predicted_wattage"))
    return (predicted.join(watts, "predicted_rate", "left")
            .select("location_id", "equipment_id", "equip_class", "rate1", "fixed_mult",
                    "predicted_rate", "predicted_wattage",
                    F.col("predicted_rate_level").alias("basis_level")))
