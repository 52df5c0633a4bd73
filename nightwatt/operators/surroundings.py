"""Streetlights compared with the lights around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightwatt.functions.text import upper_key
from nightwatt.operators.audits import EARTH_RADIUS, cube_around, metres_apart, placed_lights
from nightwatt.sources.scratch import ScratchTables


def first_reach(lights: DataFrame, k: int, reach: float = 100.0) -> float:
    """At most ``reach`` metres: less where lights are so dense that most share their cube of
    that side with more than 2 ``k``, so that the first look meets about as many everywhere."""
    while True:
        shared = (lights.groupBy(*cube_around(reach)).agg(F.count(F.lit(1)).cast("double").alias("n"))
                  .agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0)
        if shared <= 2 * k or reach < 0.01:
            return reach
        reach *= (k / shared) ** 0.5


def cubes_within(reach: float, positions: DataFrame) -> DataFrame:
    """``positions`` once for each cube that may hold lights up to ``reach`` metres away. Cubes
    that do not touch the sphere, more than half of those around, hold none."""
    side, steps = cube_side(reach), F.array(*[F.lit(s) for s in (-1, 0, 1)])
    around = positions.select("*", *cube_around(side))
    for axis in ("_x", "_y", "_z"):
        around = around.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    from_center = F.sqrt(sum((F.pow((F.col(axis) + 0.5) * side, 2) for axis in ("_x", "_y", "_z")), F.lit(0.0)))
    return around.where(F.abs(from_center - EARTH_RADIUS) <= 0.87 * side)


def cube_side(reach: float) -> float:
    """``reach`` and a little more, for the rounding of positions."""
    return reach * (1 + 1e-9) + 1e-6


def nearest_lights(lights: DataFrame, scratch: ScratchTables, k: int) -> DataFrame:
    """(_lat, _lon, nearest): for each position the ``k`` nearest lights, those at the position
    included, as (metres, id, label) in this order. ``lights`` have ``id``, ``label`` and a position.

    Positions look for lights within a reach that suits the density of most. Those that find
    too few look again at twice the distance, until all are done. Few lights can be without
    ``k`` others within a distance and yet close together, so no light is looked at by more
    than some multiple of ``k`` positions at any distance, however dense or scattered they are.
    Of the lights at one position only the first ``k`` can be among anybody's nearest, so
    thousands at one default position count as ``k``. Positions are many times more once they
    are listed by cube, which Spark does not foresee, so only few are sent to every executor.
    """
    spot, few = ["_lat", "_lon"], 10_000
    first = Window.partitionBy(*spot).orderBy("id")
    lights = scratch.keep(lights.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k).drop("_n"))
    open_, how, reach, found = lights.select(*spot).distinct(), "merge", first_reach(lights, k), None
    nearest = Window.partitionBy(*spot).orderBy("near")
    while True:
        everywhere = reach > 4 * EARTH_RADIUS
        there = lights.select("id", "label", F.col("_lat").alias("_lat2"), F.col("_lon").alias("_lon2"), *cube_around(cube_side(reach)))
        near = F.struct(metres_apart().alias("metres"), "id", "label")
        lists = scratch.keep(cubes_within(reach, open_).hint(how).join(there, ["_x", "_y", "_z"]).select(*spot, near.alias("near"))
                             .where(F.col("near.metres") <= reach)
                             .withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k)
                             .groupBy(*spot).agg(F.array_sort(F.collect_list("near")).alias("nearest")))
        done = F.lit(everywhere) | (F.size("nearest") == k)
        found = lists.where(done) if found is None else found.unionByName(lists.where(done))
        open_ = lists.where(~done).select(*spot)
        left = 0 if everywhere else open_.count()
        if not left:
            return found
        how, reach = "broadcast" if left <= few else "merge", 2 * reach


def lights_on_wrong_circuit(lights: DataFrame, scratch: ScratchTables, k: int = 8) -> DataFrame:
    """Lights for which more than half of their ``k`` nearest others share one substation that
    is not their own. Lights without a substation or a usable position take no part."""
    placed = scratch.keep(placed_lights(lights.where("substation IS NOT NULL"), "substation", "feeder")
                          .withColumn("label", upper_key("substation")))
    lists = nearest_lights(placed.select(F.col("object_id_1").alias("id"), "label", "_lat", "_lon"), scratch, k + 1)
    others = F.slice(F.filter("nearest", lambda n: n["id"] != F.col("object_id_1")), 1, k)
    labels = F.transform("_others", lambda n: n["label"])
    return (placed.join(lists.hint("merge"), ["_lat", "_lon"]).withColumn("_others", others).withColumn("_labels", labels)
            .withColumn("_counts", F.transform(F.array_distinct("_labels"), lambda s: F.struct(
                F.size(F.filter("_labels", lambda t: t == s)).alias("agreeing"), s.alias("label"))))
            .withColumn("_top", F.array_max("_counts"))
            .where((2 * F.col("_top.agreeing") > F.size("_others")) & (F.col("_top.label") != F.col("label")))
            .select("object_id_1", "substation", "feeder", F.col("_top.label").alias("neighbour_substation"), "_top.agreeing"))
