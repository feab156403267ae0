"""Boundary properties, centroids and the map layer against plain-Python versions."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from comparison import assert_same_rows, duck
from immostat import jobs
from immostat.plans import geo, reports


def _first(value):
    if isinstance(value, list):
        return value[0] if value else None
    return value


def _text(value):
    if value is None:
        return None
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def _ring_terms(ring, x0, y0):
    a = mx = my = 0.0
    for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
        xi, yi, xj, yj = x1 - x0, y1 - y0, x2 - x0, y2 - y0
        c = xi * yj - xj * yi
        a, mx, my = a + c, mx + (xi + xj) * c, my + (yi + yj) * c
    return a, mx, my


def _centroid(geometry):
    """Planar area-weighted centroid; outer rings add, holes subtract, whatever their winding."""
    if geometry is None or geometry.get("type") not in ("Polygon", "MultiPolygon"):
        return None, None
    polygons = [geometry["coordinates"]] if geometry["type"] == "Polygon" else geometry["coordinates"]
    try:
        x0, y0 = polygons[0][0][0][:2]
    except (IndexError, TypeError):
        return None, None
    total = [0.0, 0.0, 0.0]
    for polygon in polygons:
        for j, ring in enumerate(polygon):
            a, mx, my = _ring_terms([p[:2] for p in ring], x0, y0)
            sign = (1 if a > 0 else -1 if a < 0 else 0) * (1 if j == 0 else -1)
            total = [total[0] + a * sign, total[1] + mx * sign, total[2] + my * sign]
    if abs(total[0]) < 1e-12:
        return None, None
    return total[2] / (3 * total[0]) + y0, total[1] / (3 * total[0]) + x0


def test_centroid_of_square_with_hole(spark):
    # Made-up shapes: a 6x6 square with a 2x2 hole, the same with reversed winding, a point, a line.
    square = [[0, 0], [6, 0], [6, 6], [0, 6], [0, 0]]
    hole = [[1, 1], [1, 3], [3, 3], [3, 1], [1, 1]]
    rows = [
        (1, json.dumps({"type": "Polygon", "coordinates": [square, hole]}), json.dumps({"mun_code": "11001"})),
        (2, json.dumps({"type": "MultiPolygon", "coordinates": [[square[::-1], hole[::-1]]]}),
         json.dumps({"mun_code": 11002.0})),
        (3, json.dumps({"type": "Point", "coordinates": [1, 2]}), json.dumps({"mun_code": ["x", "y"]})),
        (4, json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 1], [2, 2], [0, 0]]]}), "{}"),
    ]
    df = spark.createDataFrame(rows, "feature_id bigint, geometry string, properties string")
    got = {r["feature_id"]: r for r in geo.boundary_centroids(df).collect()}
    assert (got[1]["lat"], got[1]["lon"]) == pytest.approx((3.125, 3.125))
    assert (got[2]["lat"], got[2]["lon"]) == pytest.approx((3.125, 3.125))
    assert got[2]["municipality_code"] == "11002"
    assert got[3]["municipality_code"] == "x" and got[3]["lat"] is None
    assert got[4]["lat"] is None and got[4]["lon"] is None


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_properties_and_centroids_match_python(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    raw = spark.read.parquet(f"{base}/boundary_features.parquet").collect()
    expected_props, expected_centroids = [], []
    for r in raw:
        try:
            props = json.loads(r["properties"]) if r["properties"] else None
        except ValueError:
            props = None
        try:
            geometry = json.loads(r["geometry"]) if r["geometry"] else None
        except ValueError:
            geometry = None
        props = props if isinstance(props, dict) else {}
        code = _text(_first(props.get("mun_code")))
        code = code.strip() if code is not None else None
        name = _text(_first(props.get("mun_name_fr")))
        kind = geometry.get("type") if isinstance(geometry, dict) else None
        expected_props.append((r["feature_id"], code, name, kind))
        lat, lon = _centroid(geometry if isinstance(geometry, dict) else None)
        expected_centroids.append((r["feature_id"], code, name, lat, lon))
    got_props = [tuple(x) for x in jobs.boundary_properties(spark, base).collect()]
    assert_same_rows(got_props, expected_props)
    got = [tuple(x) for x in jobs.boundary_centroids(spark, base).collect()]
    assert_same_rows(got, expected_centroids, rel=1e-7)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_map_layer_joins_metrics_to_centroids(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    metrics = duck(base).sql(reports.MAP_METRICS_SQL).fetchall()
    located = [
        r for r in jobs.boundary_centroids(spark, base).collect() if r["lat"] is not None and r["lon"] is not None
    ]
    rows = []
    for m in metrics:
        for c in located:
            if m[1] is not None and str(m[1]) == c["municipality_code"]:
                rows.append((m[0], str(m[1]), m[2], m[3], m[4], m[5], c["municipality_name_fr_geo"], c["lat"], c["lon"]))
    prices = [r[3] for r in rows if r[3] is not None]
    counts = [r[4] for r in rows if r[4] is not None]
    n_max = max(counts) if counts else None
    expected = [
        r + (None if r[4] is None else max(5.0, 25.0 * r[4] / n_max) if n_max else None,
             min(prices) if prices else None, max(prices) if prices else None)
        for r in rows
    ]
    got = [tuple(x) for x in jobs.map_layer(spark, base).collect()]
    assert_same_rows(got, expected, rel=1e-7)


def test_boundary_files_of_any_shape(spark):
    """Features spread over files, an empty collection, a repeated feature, other members and odd line breaks; made up for the test."""
    square = {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]}
    feature = lambda k, **props: {"type": "Feature", "id": k, "properties": props, "geometry": square, "bbox": [0, 0, 2, 2]}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/more")
    files = {
        "a.geojson": json.dumps({"type": "FeatureCollection", "features": [feature(1, mun_code=["11"], mun_name_fr="A"), feature(2, mun_code=12.0)]}, indent=3),
        "more/b.json": json.dumps({"features": [feature(1, mun_code=["11"], mun_name_fr="A"), feature(None)], "name": "x", "type": "FeatureCollection"}),
        "c.geojson": '{"type": "FeatureCollection", "features": []}', "d.geojson": '{"type": "FeatureCollection"}',
        "e.geojson": '{"features": [{"type": "Feature", "id": 5,\n"properties": null, "geometry": null}]}',
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
    got = jobs.load_boundary_files(spark, folder)
    assert got.columns == ["feature_id", "properties", "geometry", "municipality_code", "municipality_name_fr_geo", "geometry_type", "lat", "lon"]
    rows = sorted(((r.feature_id or 0, *r[3:]) for r in got.collect()), key=str)
    placed = ("Polygon", 1.0, 1.0)
    assert rows == [(0, None, None, *placed), (1, "11", "A", *placed), (1, "11", "A", *placed), (2, "12", None, *placed), (5, None, None, None, None, None)]
    with open(f"{folder}/broken.geojson", "w") as file:
        file.write('{"features": [')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        jobs.load_boundary_files(spark, folder)
