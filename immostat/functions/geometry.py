"""GeoJSON properties and planar polygon centroids as built-in column expressions.

Geometries stay as JSON text until needed, are parsed into Spark's variant type,
and are cut into rings and edges with built-in generators, so the work stays
inside the JVM, spreads over any number of executors and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immostat.functions.exprs import strip_text

_POINT = "array<double>"
_RING = f"array<{_POINT}>"
_POLYGON = f"array<{_RING}>"
_MULTIPOLYGON = f"array<{_POLYGON}>"

# Below this share of the summed absolute cross products, a signed area is
# taken as zero (degenerate polygon) rather than as a real, tiny area.
_ZERO_AREA = 1e-12


def parse_json_text(c: Column) -> Column:
    """JSON text into a variant; malformed text gives NULL."""
    return F.try_parse_json(c)


def first_or_scalar(doc: Column, key: str) -> Column:
    """Member ``key`` of a JSON object as a variant; a list gives its first element.

    An empty list, a missing key or a JSON null gives NULL.
    """
    path = f"$.{key}"
    as_list = F.try_variant_get(doc, path, "array<variant>")
    return F.when(as_list.isNotNull(), F.try_element_at(as_list, F.lit(1))).otherwise(
        F.try_variant_get(doc, path, "variant")
    )


def variant_text(v: Column) -> Column:
    """A JSON scalar as text; a whole number stored as a float is written without fraction."""
    kind = F.schema_of_variant(v)
    as_double = F.try_variant_get(v, "$", "double")
    is_float = kind.isin("DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    whole = is_float & (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(1e18))
    return F.when(whole, as_double.cast("decimal(38,0)").cast("string")).otherwise(
        F.try_variant_get(v, "$", "string")
    )


def code_text(v: Column) -> Column:
    """A code read from JSON (string or number) as trimmed text."""
    return strip_text(variant_text(v))


def geometry_type(geometry: Column) -> Column:
    """The ``type`` member of a GeoJSON geometry."""
    return F.try_variant_get(geometry, "$.type", "string")


def polygon_parts(geometry: Column) -> Column:
    """Coordinates of a Polygon or MultiPolygon as a list of polygons; other types give NULL."""
    kind = geometry_type(geometry)
    return (
        F.when(kind == "Polygon", F.array(F.try_variant_get(geometry, "$.coordinates", _POLYGON)))
        .when(kind == "MultiPolygon", F.try_variant_get(geometry, "$.coordinates", _MULTIPOLYGON))
    )


def first_vertex(parts: Column) -> tuple[Column, Column]:
    """(x, y) of the first vertex of a list of polygons; NULL when there is none."""
    point = F.try_element_at(F.try_element_at(F.try_element_at(parts, F.lit(1)), F.lit(1)), F.lit(1))
    return F.try_element_at(point, F.lit(1)), F.try_element_at(point, F.lit(2))


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a closed ring as ``array<struct<x1, y1, x2, y2>>``.

    A ring with fewer than two vertices has no edges. Pass a column reference.
    """
    n = F.size(ring)
    heads = F.slice(ring, 1, F.greatest(n - 1, F.lit(0)))
    return F.transform(
        heads,
        lambda p, i: F.struct(
            p[0].alias("x1"), p[1].alias("y1"), ring[i + 1][0].alias("x2"), ring[i + 1][1].alias("y2")
        ),
    )


def edge_cross(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Shoelace term x1*y2 - x2*y1 of one edge."""
    return x1 * y2 - x2 * y1


def centroid_from_moments(
    area: Column, mx: Column, my: Column, abs_area: Column, x0: Column, y0: Column
) -> tuple[Column, Column]:
    """(lon, lat) from summed shoelace moments of vertices shifted by ``(x0, y0)``.

    ``area`` is the signed sum of cross terms (twice the area), ``mx``/``my``
    the sums of (xi + xj) and (yi + yj) times each term, and ``abs_area`` the
    sum of absolute terms. NULL for a zero area or missing coordinates.
    """
    valid = x0.isNotNull() & y0.isNotNull() & (F.abs(area) > F.lit(_ZERO_AREA) * abs_area)
    lon = F.when(valid, mx / (F.lit(3.0) * area) + x0)
    lat = F.when(valid, my / (F.lit(3.0) * area) + y0)
    return lon, lat
