"""Sampling, location groups, sketches and learned fill-ins checked against brute force."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nightwatt.operators import approx, estimate, graph, sampling
from nightwatt.plans import jobs


@pytest.fixture(scope="module")
def mid(data_dir):
    return os.path.join(data_dir, "sf0.01")


# sampling ------------------------------------------------------------------------------
def _expected_k(n, f):
    return max(1, math.floor(n * f + 0.5))


@pytest.mark.parametrize("fraction", [0.01, 0.05, 0.5, 1.0])
def test_sample_sizes_are_exact_per_stratum(spark, mid, fraction):
    lights = jobs.in_scope_lights(spark, mid)
    sizes = Counter(r["substation"] for r in lights.select("substation").collect())
    sample = sampling.field_audit_sample(lights, fraction, seed=7).collect()
    got = Counter(r["substation"] for r in sample)
    assert got == {s: _expected_k(n, fraction) for s, n in sizes.items()}
    assert len({r["object_id_1"] for r in sample}) == len(sample)


def test_sample_is_the_k_smallest_hashes_and_repeatable(spark, mid):
    lights = jobs.in_scope_lights(spark, mid)
    keyed = lights.select("object_id_1", "substation",
                          F.xxhash64(F.lit(11), "object_id_1").alias("h")).collect()
    by = defaultdict(list)
    for r in keyed:
        by[r["substation"]].append(((r["h"] + (1 << 64)) % (1 << 64), r["object_id_1"]))
    want = set()
    for s, items in by.items():
        want.update(i for _, i in sorted(items)[:_expected_k(len(items), 0.05)])
    got = {r["object_id_1"] for r in sampling.field_audit_sample(lights, 0.05, seed=11).collect()}
    assert got == want
    again = {r["object_id_1"] for r in sampling.field_audit_sample(lights, 0.05, seed=11).collect()}
    other = {r["object_id_1"] for r in sampling.field_audit_sample(lights, 0.05, seed=12).collect()}
    assert again == got and other != got


def test_sample_handles_a_stratum_larger_than_many_buckets(spark):
    # made-up strata: one hot stratum of 50 000 rows, a NULL stratum and a single row
    df = spark.range(50_000).select(F.col("id").alias("object_id_1"), F.lit("12").alias("substation"))
    df = df.unionByName(spark.range(50_000, 50_010).select(F.col("id").alias("object_id_1"),
                                                           F.lit(None).cast("string").alias("substation")))
    df = df.unionByName(spark.range(60_000, 60_001).select(F.col("id").alias("object_id_1"), F.lit("7").alias("substation")))
    got = Counter(r["substation"] for r in sampling.stratified_sample(df, "substation", "object_id_1", 0.013, 3).collect())
    assert got == {"12": 650, None: 1, "7": 1}


# location groups -----------------------------------------------------------------------
def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for loc, eq in pairs:
        a, b = find(("l", loc)), find(("e", eq))
        if a != b:
            parent[a] = b
    comps = defaultdict(lambda: {"l": set(), "e": set()})
    for node in list(parent):
        comps[find(node)][node[0]].add(node[1])
    out = {}
    for c in comps.values():
        gid = min(c["l"])
        for loc in c["l"]:
            out[loc] = (gid, len(c["l"]), len(c["e"]))
    return out


def test_location_groups_match_union_find(spark, mid):
    raw = jobs.ingest_connections(spark, mid)
    pairs = [(r[0].rstrip(" ").lower(), r[1].rstrip(" ").lower())
             for r in raw.select("location_id", "equipment_id").collect()]
    got = {r["location_key"]: (r["group_id"], r["group_locations"], r["group_equipment"])
           for r in graph.linked_location_groups(raw).collect()}
    assert got == _union_find(pairs)


def test_location_groups_follow_a_long_chain(spark):
    # made-up chain: location i shares equipment with location i + 1
    rows = [(f"L{i:03d}", f"zz{i}", None, None, "Active", 1) for i in range(40)]
    rows += [(f"L{i + 1:03d}", f"zz{i}", None, None, "Active", 1) for i in range(40)]
    raw = spark.createDataFrame(rows, "location_id string, equipment_id string, connection_date date, "
                                      "disconnection_date date, connection_status string, fixed_mult int")
    got = {tuple(r)[1:] for r in graph.linked_location_groups(raw).collect()}
    assert got == {("l000", 41, 40)}


# sketches -------------------------------------------------------------------------------
def test_approx_distinct_within_bounds(spark, mid):
    hist = jobs.ingest_rate_history(spark, mid)
    got = {r["code_key"]: (r["approx_equipment"], r["history_rows"])
           for r in approx.approx_distinct_equipment_by_rate(hist).collect()}
    exact = defaultdict(set)
    rows = Counter()
    for r in hist.collect():
        k = None if r["rate1"] is None else r["rate1"].rstrip(" ").upper()
        exact[k].add(r["equipment_id"].rstrip(" ").lower())
        rows[k] += 1
    assert set(got) == set(exact)
    for k, (est, n) in got.items():
        assert n == rows[k]
        assert abs(est - len(exact[k])) <= max(2, 0.05 * len(exact[k]))


def test_approx_quantiles_rank_error(spark, mid):
    m = jobs.DEFAULT_MONTH
    res = {r["population"]: r for r in jobs.approx_kwh_quantiles(spark, mid).collect()}
    for pop, job in (("rental", jobs.rental_monthly_kwh), ("street", jobs.street_monthly_kwh)):
        vals = sorted(r["est_kwh"] for r in job(spark, mid).where(F.col("month_num") == m).collect()
                      if r["est_kwh"] is not None)
        n = len(vals)
        assert res[pop]["resolved"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = res[pop][col]
            at_or_below = sum(x <= v for x in vals) / n
            below = sum(x < v for x in vals) / n
            assert below - 0.01 <= q <= at_or_below + 0.01


# learned fill-ins -----------------------------------------------------------------------
def test_wattage_model_beats_the_light_type_baseline(spark, mid):
    staged = jobs.stage_street_lights(spark, mid)
    in_scope = jobs.in_scope_lights(spark, mid)
    feats = estimate.wattage_features(staged)
    labelled = in_scope.where(F.col("wattage") > 0).select("object_id_1", "wattage").join(feats, "object_id_1")
    split = F.xxhash64(F.lit(2024), "object_id_1") % 5 == 0
    train, test = labelled.where(~split), labelled.where(split)
    model = estimate.fit_wattage(train)
    pred = estimate.predict_wattage(test.drop("wattage"), model).join(test.select("object_id_1", "wattage"), "object_id_1")
    ours = pred.select(F.avg((F.col("predicted_wattage") == F.col("wattage")).cast("double"))).first()[0]
    base_model = estimate.fit_backoff(train, [("f_light_type",), ()], "wattage", 1)
    base = estimate.predict_backoff(test.drop("wattage"), base_model, "p") \
        .join(test.select("object_id_1", "wattage"), "object_id_1")
    baseline = base.select(F.avg((F.col("p") == F.col("wattage")).cast("double"))).first()[0]
    assert test.count() > 50
    assert ours > baseline


def test_imputed_wattage_rows_and_annual_kwh(spark, mid):
    out = jobs.impute_missing_wattage(spark, mid).collect()
    causes = {r["object_id_1"] for r in jobs.unresolved_street_causes(spark, mid).collect()}
    assert {r["object_id_1"] for r in out} == causes
    labels = {r["wattage"] for r in jobs.in_scope_lights(spark, mid).where("wattage > 0").collect()}
    hours = [r["monthly_darkness_hours"] for r in jobs.monthly_darkness(spark, mid).collect()]
    for r in out:
        assert r["predicted_wattage"] in labels
        want = sum(int((r["predicted_wattage"] * h / 1000).to_integral_value(rounding="ROUND_HALF_UP")) for h in hours)
        assert r["annual_kwh_imputed"] == want


def test_rate_prediction_beats_the_most_common_code(spark, mid):
    info = jobs.connection_info(spark, mid)
    rw = jobs.load_rate_wattage_seed(spark, mid)
    split = F.xxhash64(F.lit(5), "location_id", "equipment_id") % 5 == 0
    known = info.where(F.col("rate1").isNotNull())
    hidden = known.where(split).withColumn("true_rate", F.upper(F.rtrim("rate1"))).withColumn("rate1", F.lit(None).cast("string"))
    trial = known.where(~split).unionByName(hidden.drop("true_rate"))
    pred = estimate.predict_missing_rate(trial, rw)
    scored = pred.join(hidden.select("location_id", "equipment_id", "true_rate"), ["location_id", "equipment_id"])
    ours = scored.select(F.avg((F.col("predicted_rate") == F.col("true_rate")).cast("double"))).first()[0]
    top = known.where(~split).groupBy(F.upper(F.rtrim("rate1")).alias("r")).count().orderBy(F.desc("count")).first()["r"]
    base = hidden.select(F.avg((F.col("true_rate") == F.lit(top)).cast("double"))).first()[0]
    assert ours > base
