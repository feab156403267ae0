"""The published map, the stored report queries, and the reports on a case worked out by hand."""

from __future__ import annotations

import json
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows, duck
from immostat import jobs
from immostat.functions.exprs import round_half_away
from immostat.operators.hierarchy import attach_hierarchy, enrich_facts, flatten_hierarchy
from immostat.operators.ranking import position_in_order
from immostat.plans import deliveries, geo, reports
from immostat.queries import REPORTS


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_map_holds_every_feature_of_its_municipalities(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    menu = jobs.publish_map(spark, base).orderBy("position").collect()
    layer, metrics = jobs.map_layer(spark, base).collect(), jobs.map_metrics(spark, base).collect()
    codes = Counter(r.municipality_code for r in jobs.boundary_properties(spark, base).collect())
    placed = {r.municipality_code for r in jobs.boundary_centroids(spark, base).collect() if r.lat is not None}
    offered = [t for t in geo.MAP_TYPES if t in {r.property_type for r in layer}]
    assert [(m.property_type, m.position, m.shown_first) for m in menu] == [(t, k, k == 1) for k, t in enumerate(offered, 1)]
    stored = spark.table("map_areas").collect()
    for m in menu:
        here = {r.municipality_code: (r.avg_median_price, r.n_transactions) for r in layer if r.property_type == m.property_type}
        assert m.n_markers == sum(r.property_type == m.property_type for r in layer)
        assert m.n_unmapped == sum(r.property_type == m.property_type and str(r.municipality_code) not in placed for r in metrics)
        assert m.n_areas == sum(codes[c] for c in here)
        features = [json.loads(r.feature) for r in stored if r.property_type == m.property_type]
        assert Counter(f["id"] for f in features) == Counter({c: codes[c] for c in here})
        for f in features:
            price, sales = here[f["id"]]
            assert f["type"] == "Feature" and f["geometry"]["type"]
            assert f["properties"] == {"avg_median_price": pytest.approx(price), "n_transactions": sales}


def test_map_without_places_has_no_menu(spark, data_root):
    base = f"{data_root}/odd"
    features = jobs.tables.boundary_features(spark, base).limit(0)
    assert geo.publish_map(jobs.map_metrics(spark, base), geo.boundary_centroids(features), features, "map_areas_empty").count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_stored_queries_give_the_reports(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    summary = jobs.run_analysis(spark, base).orderBy("position").collect()
    assert [(r.position, r.report) for r in summary] == list(enumerate(REPORTS, 1))
    for r in summary:
        table, report = spark.table(r.report), getattr(jobs, r.report)(spark, base)
        assert table.dtypes == report.dtypes and table.count() == r.row_count
        assert_same_rows(rows(table), rows(report))


def test_lost_cells_are_set_aside(spark, data_root):
    base = f"{data_root}/odd"
    jobs.check_deliveries(spark, base)
    assert_same_rows(rows(spark.table("lost_cells")), duck(base).sql(deliveries.LOST_CELLS_SQL).fetchall())


@pytest.fixture(scope="module")
def worked_case(spark):
    """Two districts, one of which skips the province level, and a code (9999) without a node; made up for the test."""
    nodes = [
        (10, "Nord", None, 1), (100, "Prov", 10, 2), (1000, "D1", 100, 3), (2000, "D2", 10, 3),
        (1001, "A", 1000, 4), (1002, "B", 1000, 4), (1003, "C", 1000, 4), (2001, "E", 2000, 4), (2002, "F", 2000, 4),
    ]
    facts = [
        (1001, "Q1", 50, 100, 80, 130), (1001, "Q2", 60, 200, 150, 249), (1002, "Q1", 70, 450, 400, 520), (1002, "Q2", 49, 900, 800, 1000),
        (1003, "Q1", None, None, None, None), (2001, "Q1", 100, 300, 250, 350), (2002, "Q1", 100, 500, 450, 590),
        (2002, "Q2", 50, None, None, None), (9999, "Q1", 80, 700, 600, 800),
    ]
    code_list = spark.createDataFrame(
        [(code, name, name, name, up, level) for code, name, up, level in nodes],
        "refnis long, name_fr string, name_nl string, name_de string, sup_refnis long, lvl_refnis long",
    )
    staged = spark.createDataFrame(
        [(code, "x", 2020, quarter, "house_all", n, *[p and float(p) for p in prices]) for code, quarter, n, *prices in facts],
        "refnis long, municipality string, year long, quarter string, property_type string, n_transactions long, "
        "median_price double, price_q1 double, price_q3 double",
    )
    return staged.cache(), flatten_hierarchy(code_list).cache()


WORKED_RESULTS = {
    "missing_data_pct": [
        ("house_all", "D2", 3, 0, 0, 0, 0.0), ("house_all", None, 1, 0, 0, 0, 0.0), ("house_all", "D1", 5, 1, 1, 2, 40.0),
    ],
    "top_price_per_district": [("D1", "B", 450.0, 1), ("D1", "A", 150.0, 2), ("D2", "F", 500.0, 1), ("D2", "E", 300.0, 2), (None, None, 700.0, 1)],
    "intra_year_variation": [("A", "D1", 47.14)],
    "largest_district_gap": [("D1", "B", 450.0, 250.0, 200.0), ("D2", "E", 300.0, 400.0, 100.0), ("D2", "F", 500.0, 400.0, 100.0)],
    "widest_iqr": [(None, None, 200.0), ("F", "D2", 140.0), ("B", "D1", 120.0), ("E", "D2", 100.0), ("A", "D1", 75.0)],
    "sales_share": [
        ("D1", "C", None, 229, None, 1), ("D1", "B", 119, 229, 51.97, 2), ("D1", "A", 110, 229, 48.03, 3),
        ("D2", "F", 150, 250, 60.0, 1), ("D2", "E", 100, 250, 40.0, 2),
    ],
    "top_price_overall": [(None, None, 700.0), ("D2", "F", 500.0), ("D1", "B", 450.0), ("D2", "E", 300.0), ("D1", "A", 150.0)],
    "yearly_trend": [(2020, 559, 450.0)],
}


@pytest.mark.parametrize("report", WORKED_RESULTS)
def test_reports_on_a_worked_case(worked_case, report):
    """Sums may be made per code before names are attached, or per name afterwards."""
    staged, flat = worked_case
    make = {"yearly_trend": lambda facts, _: facts, "intra_year_variation": reports.yearly_spread}.get(report, reports.figures)
    for given in (attach_hierarchy(make(staged, ["refnis"]), flat) if report != "yearly_trend" else staged, make(enrich_facts(staged, flat), reports.NAMES)):
        assert_same_rows(rows(getattr(reports, report)(given)), WORKED_RESULTS[report])


def test_codes_of_one_name_vary_together(spark):
    """The variation of a municipality with two codes is that of all its prices."""
    facts = [(code, 2020, "house_all", 60, price) for code, price in ((1, 100.0), (1, 140.0), (1, 90.0), (2, 300.0), (2, 310.0), (3, 50.0))]
    staged = spark.createDataFrame(facts, "refnis long, year long, property_type string, n_transactions long, median_price double")
    spreads = reports.yearly_spread(staged, ["refnis"]).selectExpr("*", "'X' AS municipality_name_fr", "'D' AS district_name_fr")
    prices = [f[4] for f in facts]
    assert rows(reports.intra_year_variation(spreads)) == [("X", "D", round(100 * statistics.stdev(prices) / statistics.mean(prices), 2))]


def test_reports_read_and_join_no_more_than_they_need(spark, data_root):
    base = f"{data_root}/sf0.001"
    plans = {job: getattr(jobs, job)(spark, base)._jdf.queryExecution().toString() for job in ("missing_data_pct", "missing_pct_box_stats", "yearly_trend", "top_price_per_district")}
    read = {job: set(re.findall(r"c\d\d", "".join(re.findall("ReadSchema: struct<[^>]*c\\d\\d:[^>]*>", plan)))) for job, plan in plans.items()}
    assert read["missing_data_pct"] == read["missing_pct_box_stats"] == {"c00", "c05", "c10", "c15", "c20"}
    assert read["yearly_trend"] == {"c00", "c02", "c03", "c05", "c06"} and read["top_price_per_district"] == {"c00", "c05", "c06"}
    joined = plans["top_price_per_district"].split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].split("Join LeftOuter")[1]
    assert "Aggregate [refnis" in joined


def test_positions_run_on_across_ranges(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS score")
    order = [F.col("score").desc(), F.col("id").asc()]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the small ranges apart
    try:
        got = position_in_order(df, order).orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert [(r.id, r.score) for r in got] == sorted(((k, k % 7) for k in range(1000)), key=lambda r: (-r[1], r[0]))
    assert [r.position for r in got] == list(range(1, 1001))


def test_rounding_of_very_large_values(spark):
    got = spark.createDataFrame([(2e27,), (2.5,), (None,)], "x double").select(round_half_away("x", 0)).collect()
    assert [r[0] for r in got] == [2e27, 3.0, None]
