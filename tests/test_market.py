"""Price index, market phases, nearby prices and price estimates against SQL, plain Python and held-out prices."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows, duck
from immostat import jobs
from immostat.plans import estimates, market, neighbours


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_price_index_matches_sql(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    assert_same_rows([tuple(r) for r in jobs.price_index(spark, base).collect()], duck(base).sql(market.PRICE_INDEX_SQL).fetchall())


def _best_phases(rows: list[tuple[int, float]]) -> list[tuple]:
    """Try every division; ties go to the one whose later phases start earliest."""
    n, k = len(rows), min(4, len(rows) // 3)
    tried = []
    for cuts in itertools.combinations(range(3, n - 2), k - 1) if k else []:
        bounds = [0, *cuts, n]
        if min(b - a for a, b in zip(bounds, bounds[1:])) < 3:
            continue
        parts = [np.array(rows[a:b], float).T for a, b in zip(bounds, bounds[1:])]
        lines = [np.polyfit(x - x[0], y, 1) for x, y in parts]
        total = sum(((np.polyval(line, x - x[0]) - y) ** 2).sum() for line, (x, y) in zip(lines, parts))
        tried.append((total, cuts, [(j + 1, int(x[0]), int(x[-1]), line[0]) for j, (line, (x, _)) in enumerate(zip(lines, parts))]))
    least = min((t[0] for t in tried), default=0)
    return min((t for t in tried if t[0] <= least + 1e-6), key=lambda t: t[1])[2] if tried else []


def test_market_phases_equal_all_divisions(spark):
    choose, series = random.Random(3), {}
    for area, n in enumerate([2, 3, 5, 6, 11, 12, 13, 16, 16, 20]):
        years = sorted(choose.sample(range(2000, 2024), n))
        series[area] = [(year, 100.0 if area == 7 else 100 + choose.gauss(0, 5) + 2 * abs(year - 2012)) for year in years]
    series[None] = series.pop(9)
    rows = [(area, "x", year, price) for area, own in series.items() for year, price in own] + [(1, "x", 1990, None)]
    found = market.market_phases(spark.createDataFrame(rows, "area_code long, property_type string, year long, price_index double")).collect()
    expected = [(area, "x", *phase) for area, own in series.items() for phase in _best_phases(own)]
    assert_same_rows([tuple(r) for r in found], expected)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_nearby_prices_match_sql(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    con, centroids = duck(base), jobs.boundary_centroids(spark, base).toPandas()
    con.register("centroids", centroids)
    assert_same_rows([tuple(r) for r in jobs.nearby_prices(spark, base).collect()], con.sql(neighbours.NEARBY_PRICES_SQL).fetchall())


def test_nearest_places_anywhere_on_earth(spark):
    """A dense town, lone islands, both poles and the date line, against every pair."""
    choose = random.Random(2)
    at = [(50 + choose.gauss(0, 0.01), 4 + choose.gauss(0, 0.01)) for _ in range(60)] + [(choose.uniform(-90, 90), choose.uniform(-180, 180)) for _ in range(40)]
    at += [(0, 179.99), (0, -179.99), (90, 0), (-90, 12), (50, 4), (50, 4)]
    places = spark.createDataFrame([("a", k, float(y), float(x)) for k, (y, x) in enumerate(at)] + [("b", 1, 0.0, 0.0)], "kind string, id long, lat double, lon double")
    xyz = np.array([[np.cos(np.radians(y)) * np.cos(np.radians(x)), np.cos(np.radians(y)) * np.sin(np.radians(x)), np.sin(np.radians(y))] for y, x in at])
    found = {}
    for r in neighbours.nearest_places(places, 4).collect():
        found.setdefault((r.kind, r.id), []).append((r.distance_km, r.other))
    assert ("b", 1) not in found and len(found) == len(at)
    for k in range(len(at)):
        distances = sorted(2 * 6371 * np.arcsin(np.minimum(1, np.linalg.norm(xyz - xyz[k], axis=1) / 2))[np.arange(len(at)) != k])
        assert [d for d, _ in sorted(found["a", k])] == pytest.approx(distances[:4], abs=1e-4)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_estimates_of_blanked_prices(spark, data_root, dataset):
    facts = jobs.latest_facts(spark, f"{data_root}/{dataset}").cache()
    point = F.xxhash64("refnis", "municipality", "year", "quarter", "property_type")
    blanked = (F.pmod(point, F.lit(10)) == 3) & F.col("median_price").isNotNull()
    hidden = facts.withColumn("price", F.col("median_price")).select("*", *(F.when(~blanked, F.col(c)).alias(f"seen_{c}") for c in ("median_price", "price_q1", "price_q3")))
    given = hidden.withColumns({c: F.col(f"seen_{c}") for c in ("median_price", "price_q1", "price_q3")})
    filled = estimates.fill_missing_prices(given)
    assert filled.count() == facts.count() and filled.where("filled_price IS NULL OR filled_price <= 0").isEmpty()
    good = filled.where("median_price IS NULL AND price IS NOT NULL").agg(F.avg((F.abs(F.col("filled_price") / F.col("price") - 1) <= 0.08).cast("int"))).first()[0]
    assert good > 0.6, good


def test_estimates_of_odd_rows(spark):
    """NULL keys, a place and a quarter without prices, and a type that has none."""
    schema = "refnis long, municipality string, year long, quarter string, property_type string, median_price double"
    rows = [(1, "A", 2020, "Q1", "x", 100.0), (1, "A", 2020, "Q2", "x", None), (None, None, None, None, "x", None), (1, "B", 2031, "Q1", "x", None), (1, "A", 2020, "Q1", "y", None), (2, "C", 2020, "Q1", "x", 0.0)]
    found = estimates.fill_missing_prices(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.refnis or 0, r.municipality or "", r.property_type, r.filled_price and round(r.filled_price)) for r in found if r.property_type == "x") == [
        (0, "", "x", 100), (1, "A", "x", 100), (1, "A", "x", 100), (1, "B", "x", 100), (2, "C", "x", 0)
    ]
    assert [r.filled_price for r in found if r.property_type == "y"] == [None]


def test_neighbours_are_not_broadcast(spark, monkeypatch):
    """Places are looked for in 27 cubes each, so their small files say nothing about the rows that are joined."""
    plans, keep = [], neighbours.kept

    def watched(df, label):
        plans.append((label, df._jdf.queryExecution().executedPlan().toString()))
        return keep(df, label)

    monkeypatch.setattr(neighbours, "kept", watched)
    places = spark.range(50).selectExpr("'a' AS kind", "id", "50 + id / 100.0D AS lat", "4 + id % 7 / 100.0D AS lon")
    assert neighbours.nearest_places(places, 3).count() == 150
    near = [plan for label, plan in plans if label == "near"]
    assert near and not any("BroadcastHashJoin" in plan for plan in near)


def test_market_phases_take_one_row_a_series(spark):
    """Runs of years are not rows: the plan has no join, so what is shuffled grows with the index alone."""
    index = spark.range(40).selectExpr("id % 2 AS area_code", "'x' AS property_type", "2000 + id div 2 AS year", "100.0D + id AS price_index")
    phases = market.market_phases(index)
    assert phases.count() == 8 and "Join" not in phases._jdf.queryExecution().executedPlan().toString()


def test_estimates_move_each_place_once(spark, monkeypatch):
    """With more places than can be broadcast, rows are not joined to places; only those of places without prices look further."""
    monkeypatch.setattr(estimates, "fits_broadcast", lambda df, rows: df.count() <= 100)
    facts = spark.range(2000).selectExpr("id % 500 AS refnis", "'A' AS municipality", "2000 + id div 500 AS year", "'Q1' AS quarter", "'x' AS property_type", "100.0D + id AS median_price")
    plan = estimates.fill_missing_prices(facts)._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Join" in line and "_place" in line for line in plan.splitlines())


def test_figures_of_a_place_are_summed_where_they_lie(spark, data_root):
    """Facts have each municipality in one partition, so its yearly sums move only to join their areas."""
    plan = jobs.area_totals(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(refnis#\d+L?, year#", plan)


def test_prices_of_a_code_move_once_for_their_earlier_year_and_their_areas(spark, data_root):
    plan = jobs.price_index(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(refnis#\d+L?, property_type#\d+, \d+\)", plan)


def test_far_pairs_are_dropped_before_they_are_ranked(spark, monkeypatch):
    """A round keeps only the neighbours that lie within its reach, as others cannot tell that a place is done."""
    rounds, keep = [], neighbours.kept

    def watched(df, label):
        stored = keep(df, label)
        rounds.extend([stored] if label == "near" else [])
        return stored

    monkeypatch.setattr(neighbours, "kept", watched)
    places = spark.range(400).selectExpr("'a' AS kind", "id", "50 + id div 20 / 100.0D AS lat", "4 + id % 20 / 100.0D AS lon")
    assert neighbours.nearest_places(places, 6).count() == 2400
    assert len(rounds) > 1
    for near in rounds:
        assert near.groupBy("kind", "id").agg(F.count(F.lit(1)).alias("n"), F.max("n_within").alias("n_within")).where("n <> n_within").isEmpty()


def test_nearest_places_of_repeated_and_null_keys(spark):
    """A place that is listed twice counts twice, and one without a kind has no neighbours."""
    rows = [("a", 1, 50.0, 4.0), ("a", 1, 50.0, 4.0), ("a", 2, 50.01, 4.0), ("a", 3, 51.0, 4.0), (None, 4, 50.0, 4.0), (None, 5, 50.0, 4.0)]
    found = neighbours.nearest_places(spark.createDataFrame(rows, "kind string, id long, lat double, lon double"), 2).collect()
    assert sorted((r.id, r.other) for r in found) == [(1, 2), (1, 2), (2, 1), (2, 1), (3, 1), (3, 2)]
