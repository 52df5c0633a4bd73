"""Audits of the data the energy estimates rest on, and estimates for past months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightwatt.functions.text import is_lighting_tag, loose_key
from nightwatt.operators import energy, rates
from nightwatt.schemas import STILL_CONNECTED
from nightwatt.sources.scratch import ScratchTables

#: Radius of the sphere on which distances between lights are measured, in metres.
EARTH_RADIUS = 6_371_000.0


def rate_sequence_gaps(*histories: DataFrame) -> DataFrame:
    """Lighting equipment whose rate-history sequence numbers skip or repeat across locations.

    Rows of all ``histories`` count together. They are first reduced to one per equipment
    and number, so a long history of one equipment never meets in one task.
    """
    rows = None
    for history in histories:
        part = history.where(is_lighting_tag("um_equipment_id")).select(
            loose_key("um_equipment_id").alias("equipment_key"), loose_key("um_location_id").alias("_loc"),
            F.col("um_connect_seq").cast("int").alias("_seq"))
        rows = part if rows is None else rows.unionByName(part)
    numbers = (rows.where(F.col("_seq").isNotNull()).groupBy("equipment_key", "_seq")
               .agg((F.min("_loc") != F.max("_loc")).alias("_repeated")))
    span = F.col("highest_seq").cast("bigint") - F.col("lowest_seq") + 1
    return (numbers.groupBy("equipment_key")
            .agg(F.min("_seq").alias("lowest_seq"), F.max("_seq").alias("highest_seq"),
                 F.count(F.lit(1)).alias("_held"), F.count_if("_repeated").alias("repeated_numbers"))
            .select("equipment_key", "lowest_seq", "highest_seq", (span - F.col("_held")).alias("missing_numbers"),
                    "repeated_numbers")
            .where("missing_numbers > 0 OR repeated_numbers > 0"))


def class_wattage_outliers(info: DataFrame, rate_wattage: DataFrame) -> DataFrame:
    """Active connections whose wattage is more than double, or less than half, the most
    frequent one of their equipment class (of equally frequent ones the lowest)."""
    rows = (energy.attach_wattage(info, rate_wattage).where("equip_class IS NOT NULL AND wattage IS NOT NULL")
            .withColumn("_class", loose_key("equip_class")))
    usual = (rows.groupBy("_class", "wattage").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("_class").agg(F.max(F.struct("_n", (-F.col("wattage")).alias("_low"))).alias("_top"))
             .select("_class", (-F.col("_top._low")).alias("usual_wattage")))
    return (rows.join(usual, "_class")
            .where("wattage > 2 * usual_wattage OR 2 * wattage < usual_wattage")
            .select("location_id", "equipment_id", "equip_class", "rate1", "wattage", "usual_wattage"))


def restate_rental_month(connections: DataFrame, raw_equipment: DataFrame, history_with_time: DataFrame,
                         rate_wattage: DataFrame, monthly: DataFrame, year: int, month: int) -> DataFrame:
    """Estimated kWh of a past month, from the connections that existed on at least one of
    its days and the rates written before it ended. Status plays no part, and every
    connection gets the whole month."""
    first = dt.date(year, month, 1)
    following = dt.date(year + month // 12, month % 12 + 1, 1)
    end = F.col("disconnection_date")
    connected = connections.where(
        (F.col("connection_date") < F.lit(following))
        & (end.isNull() | (end == F.lit(STILL_CONNECTED).cast("date")) | (end >= F.lit(first))))
    known = (history_with_time.where(F.col("modified_at") < F.lit(following.isoformat()).cast("timestamp_ntz"))
             .select(*rates.RATE_HISTORY_COLUMNS))
    info = rates.connection_info(connected, raw_equipment, rates.current_rate(known, connected))
    return energy.rental_monthly_kwh(info, rate_wattage, monthly, [month])


def metres_apart() -> Column:
    """Metres along the sphere between (_lat, _lon) and (_lat2, _lon2), by haversines."""
    lat, lat2 = F.radians("_lat"), F.radians("_lat2")
    h = (F.pow(F.sin((lat2 - lat) / 2), 2)
         + F.cos(lat) * F.cos(lat2) * F.pow(F.sin(F.radians(F.col("_lon2") - F.col("_lon")) / 2), 2))
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def cube_around(metres: float) -> list[Column]:
    """The cube of side ``metres`` that holds (_lat, _lon). Cubes have no seam at the
    poles or the date line, and a straight line is never longer than the way around."""
    lat, lon = F.radians("_lat"), F.radians("_lon")
    xyz = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(c * EARTH_RADIUS / metres).alias(f"_{n}") for n, c in zip("xyz", xyz)]


def placed_lights(lights: DataFrame, *columns: str) -> DataFrame:
    """``object_id_1``, ``columns`` and the position, as ``_lat`` and ``_lon``, of the lights
    that have a usable one."""
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    return (lights.where(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)))
            .select("object_id_1", *columns, lat.alias("_lat"), lon.alias("_lon")))


def double_mapped_lights(lights: DataFrame, scratch: ScratchTables, metres: float = 15.0) -> DataFrame:
    """Lights with another one at most ``metres`` away, how many, and the nearest.

    Lights without a usable position take no part. Lights at one position are counted
    together, and only different positions in touching cubes are compared, so thousands
    of lights at one default position give no pairs.
    """
    placed = placed_lights(lights)
    spot = ["_lat", "_lon"]
    # stored, so that joins know its size and can split the lights of one position
    spots = scratch.keep(placed.groupBy(*spot).agg(F.count(F.lit(1)).alias("_n"), F.min("object_id_1").alias("_first")))
    # the second lowest id is the nearest other light of the lowest one at its position
    second = (placed.join(spots.where("_n > 1"), spot).where("object_id_1 != _first")
              .groupBy(*spot).agg(F.min("object_id_1").alias("_second")))
    celled = spots.select("*", *cube_around(metres * (1 + 1e-9) + 1e-6))
    steps = F.array(*[F.lit(s) for s in (-1, 0, 1)])
    around = celled.select(F.col("_lat").alias("_lat2"), F.col("_lon").alias("_lon2"), F.col("_n").alias("_n2"),
                           F.col("_first").alias("_first2"), "_x", "_y", "_z")
    for axis in ("_x", "_y", "_z"):
        around = around.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    near = (celled.join(around, ["_x", "_y", "_z"]).where("_lat != _lat2 OR _lon != _lon2")
            .withColumn("_m", metres_apart()).where(F.col("_m") <= metres)
            .groupBy(*spot).agg(F.sum("_n2").alias("_others"),
                                F.min(F.struct(F.col("_m").alias("m"), F.col("_first2").alias("id"))).alias("_near")))
    same = F.when(F.col("_n") > 1, F.struct(F.lit(0.0).alias("m"), F.when(
        F.col("object_id_1") == F.col("_first"), F.col("_second")).otherwise(F.col("_first")).alias("id")))
    found = scratch.keep(spots.join(second, spot, "left").join(near, spot, "left").where("_n > 1 OR _others > 0"))
    return (placed.join(found, spot)
            .withColumn("_best", F.array_min(F.array_compact(F.array(same, "_near"))))
            .select("object_id_1", (F.col("_n") - 1 + F.coalesce("_others", F.lit(0))).alias("neighbours"),
                    F.col("_best.id").alias("nearest_object_id_1"), F.col("_best.m").alias("distance_m")))
