"""The search for the lights around a light, on made-up positions."""

import numpy as np

from nightwatt.operators import surroundings
from nightwatt.operators.audits import EARTH_RADIUS, cube_around
from nightwatt.sources.scratch import ScratchTables


def test_dense_and_scattered_lights_find_their_nearest_without_meeting_all(spark, scratch):
    rng, k = np.random.default_rng(4), 5
    # a car park of 1,500 lights, a town around it, 20 lights at one default position, and a few far away
    at = np.concatenate([[44, -71.9] + rng.random((1500, 2)) * 0.0006, [44, -71.9] + rng.random((300, 2)) * 0.05,
                         np.tile([[44.01, -71.89]], (20, 1)), [44, -71.9] + rng.random((6, 2)) * 0.3])
    lights = spark.createDataFrame([(i, "12", float(a), float(b)) for i, (a, b) in enumerate(at)],
                                   "id long, label string, _lat double, _lon double")
    reach = surroundings.first_reach(lights, k)
    cubes = [r["count"] for r in lights.groupBy(*cube_around(reach)).count().collect()]
    assert sum(n * n for n in cubes) <= 2 * k * len(at)  # 100 m would give over 1,000 for each light

    got = {(r._lat, r._lon): [n.id for n in r.nearest]
           for r in surroundings.nearest_lights(lights, ScratchTables(spark, "t"), k).collect()}
    lat, lon = np.radians(at).T
    for i, spot in enumerate(at):
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        metres = 2 * EARTH_RADIUS * np.arcsin(np.sqrt(h))
        assert got[tuple(spot)] == np.lexsort((np.arange(len(at)), metres))[:k].tolist()
