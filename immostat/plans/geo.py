"""Municipal boundaries, their centroids, and the map-ready metrics table.

Boundary features arrive one GeoJSON feature per row. Properties and
geometries are parsed per row with built-in expressions; centroids are
aggregates over exploded edges, and the map layer joins the (already
aggregated) map metrics to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.functions.geometry import (
    centroid_from_moments,
    code_text,
    edge_cross,
    first_or_scalar,
    first_vertex,
    geometry_type,
    parse_json_text,
    polygon_parts,
    ring_edges,
    variant_text,
)
from immostat.operators.stats import present_categories
from immostat.sources.catalog import kept, replace_table

MARKER_SIZE = 25.0
MARKER_FLOOR = 5.0
# Property types that the map can show, in the order of its menu.
MAP_TYPES = ["apartment", "house_all", "house_open", "house_closed"]


def described(features: DataFrame) -> DataFrame:
    """Add each feature's code as trimmed text, its French name and its geometry type.

    A property given as a list contributes its first element; an empty list or
    a missing key gives NULL. A numeric code is written without a fraction.
    """
    props = parse_json_text(F.col("properties"))
    return features.select(
        "*",
        code_text(first_or_scalar(props, "mun_code")).alias("municipality_code"),
        variant_text(first_or_scalar(props, "mun_name_fr")).alias("municipality_name_fr_geo"),
        geometry_type(parse_json_text(F.col("geometry"))).alias("geometry_type"),
    )


def boundary_properties(features: DataFrame) -> DataFrame:
    """One row per feature: its id, code, French name and geometry type."""
    return described(features).select("feature_id", "municipality_code", "municipality_name_fr_geo", "geometry_type")


def load_boundaries(collected: DataFrame) -> DataFrame:
    """One row per feature as read from boundary files, with its code, name, geometry type and centroid.

    A feature may occur more than once. Each occurrence is numbered and stored before its
    centroid is looked up by that number, and the features of a large file are dealt to
    many tasks there.
    """
    numbered = collected.repartition("feature_id").withColumn("occurrence", F.monotonically_increasing_id())
    numbered = kept(numbered, "boundaries")
    by_number = numbered.select(F.col("occurrence").alias("feature_id"), "properties", "geometry")
    centroids = boundary_centroids(by_number).select(F.col("feature_id").alias("occurrence"), "lat", "lon")
    return described(numbered).join(centroids, "occurrence").drop("occurrence")


def boundary_centroids(features: DataFrame) -> DataFrame:
    """One row per feature with the planar area-weighted centroid of its polygons.

    Coordinates are used as given (``lon`` is x, ``lat`` is y), without any
    projection. Non-polygon or zero-area geometries give NULL coordinates.

    Polygons, rings and edges are exploded into rows (outer explodes, so a
    feature without rings keeps one row of NULLs) and the shoelace sums are
    plain aggregates: first per ring, to orient it (outer rings add, holes
    subtract, whatever their winding), then per feature. All edges of a
    feature come from one input row, so the map-side partial aggregation
    leaves one row per ring before the first shuffle and the shuffles stay
    as small as the number of rings. Vertices are shifted by the feature's
    first vertex to limit cancellation.
    """
    props = parse_json_text(F.col("properties"))
    parsed = features.select(
        "feature_id",
        code_text(first_or_scalar(props, "mun_code")).alias("municipality_code"),
        variant_text(first_or_scalar(props, "mun_name_fr")).alias("municipality_name_fr_geo"),
        polygon_parts(parse_json_text(F.col("geometry"))).alias("_parts"),
    )
    keys = ["feature_id", "municipality_code", "municipality_name_fr_geo"]
    x0, y0 = first_vertex(F.col("_parts"))
    shifted = parsed.select(*keys, x0.alias("_x0"), y0.alias("_y0"), "_parts")
    polygons = shifted.select(*keys, "_x0", "_y0", F.posexplode_outer("_parts").alias("_pi", "_polygon"))
    rings = polygons.select(*keys, "_x0", "_y0", "_pi", F.posexplode_outer("_polygon").alias("_ri", "_ring"))
    edges = rings.select(*keys, "_x0", "_y0", "_pi", "_ri", F.inline_outer(ring_edges(F.col("_ring"))))
    xi, yi = F.col("x1") - F.col("_x0"), F.col("y1") - F.col("_y0")
    xj, yj = F.col("x2") - F.col("_x0"), F.col("y2") - F.col("_y0")
    terms = edges.select(
        *keys, "_x0", "_y0", "_pi", "_ri",
        xi.alias("_xi"), yi.alias("_yi"), xj.alias("_xj"), yj.alias("_yj"),
    ).withColumn("_c", edge_cross(F.col("_xi"), F.col("_yi"), F.col("_xj"), F.col("_yj")))
    per_ring = terms.groupBy(*keys, "_x0", "_y0", "_pi", "_ri").agg(
        F.sum("_c").alias("_a"),
        F.sum((F.col("_xi") + F.col("_xj")) * F.col("_c")).alias("_mx"),
        F.sum((F.col("_yi") + F.col("_yj")) * F.col("_c")).alias("_my"),
        F.sum(F.abs("_c")).alias("_abs"),
    )
    sign = F.signum("_a") * F.when(F.col("_ri") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    per_feature = per_ring.groupBy(*keys, "_x0", "_y0").agg(
        F.sum(F.col("_a") * sign).alias("_a"),
        F.sum(F.col("_mx") * sign).alias("_mx"),
        F.sum(F.col("_my") * sign).alias("_my"),
        F.sum("_abs").alias("_abs"),
    )
    lon, lat = centroid_from_moments(
        F.col("_a"), F.col("_mx"), F.col("_my"), F.col("_abs"), F.col("_x0"), F.col("_y0")
    )
    return per_feature.select(*keys, lat.alias("lat"), lon.alias("lon"))


def map_layer(metrics: DataFrame, centroids: DataFrame) -> DataFrame:
    """Map metrics with coordinates, a marker size and the shared price range.

    Metrics join centroids on the code as text; a code with two features gives
    two rows, and rows without coordinates are dropped. Both sides are already
    one row per municipality or feature, so adaptive execution broadcasts
    whichever is small at run time. The price range and the largest sales
    figure are taken over all remaining rows of every property type: a global
    aggregate reduced to one row, attached to every row through a broadcast of
    that single row, so the whole layer is one job in which the joined rows are
    computed once and feed both the aggregate and the output.
    """
    located = centroids.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("municipality_code").alias("_geo_code"), "municipality_name_fr_geo", "lat", "lon"
    )
    keyed = metrics.withColumn("municipality_code", F.col("municipality_code").cast("string"))
    joined = keyed.join(located, keyed["municipality_code"] == located["_geo_code"], "inner").drop("_geo_code")
    extent = joined.agg(
        F.min("avg_median_price").cast("double").alias("price_min"),
        F.max("avg_median_price").cast("double").alias("price_max"),
        F.max("n_transactions").alias("_n_max"),
    ).withColumn("_one", F.lit(1))
    scaled = joined.withColumn("_one", F.lit(1)).join(F.broadcast(extent), "_one")
    n = F.col("n_transactions")
    marker = F.when(
        n.isNotNull(),
        F.greatest(
            F.try_divide(n.cast("double") * F.lit(MARKER_SIZE), F.col("_n_max").cast("double")),
            F.lit(MARKER_FLOOR),
        ),
    )
    return scaled.select(
        "municipality_name_fr",
        "municipality_code",
        "district",
        "avg_median_price",
        "n_transactions",
        "property_type",
        "municipality_name_fr_geo",
        "lat",
        "lon",
        marker.alias("marker_size"),
        "price_min",
        "price_max",
    )


def map_areas(layer: DataFrame, features: DataFrame) -> DataFrame:
    """The boundary features of each property type's municipalities, as GeoJSON text with price and sales.

    Every feature of a code on the map is an area, whatever its geometry, which stays
    as it came.
    """
    figures = layer.groupBy("property_type", "municipality_code").agg(
        F.max("avg_median_price").alias("avg_median_price"), F.max("n_transactions").alias("n_transactions")
    )
    code = code_text(first_or_scalar(parse_json_text(F.col("properties")), "mun_code"))
    areas = features.select(code.alias("municipality_code"), F.translate("geometry", "\r\n", "  ").alias("geometry")).join(figures, "municipality_code")
    head = F.to_json(
        F.struct(F.lit("Feature").alias("type"), F.col("municipality_code").alias("id"), F.struct("avg_median_price", "n_transactions").alias("properties")),
        {"ignoreNullFields": "false"},
    )
    feature = F.concat(F.expr("left(head, length(head) - 1)"), F.lit(',"geometry":'), "geometry", F.lit("}"))
    return areas.withColumn("head", head).select(feature.alias("feature"), "property_type")


def publish_map(metrics: DataFrame, centroids: DataFrame, features: DataFrame, name: str = "map_areas", root: str | None = None) -> DataFrame:
    """Write the map's areas and return its menu: one row per property type that the map offers.

    Table ``name`` holds a folder per property type with one GeoJSON feature a line.
    The menu counts markers, areas, and the municipalities that have no place on the map.
    """
    metrics, centroids = kept(metrics, "metrics"), kept(centroids, "centroids")
    layer = kept(map_layer(metrics, centroids), "layer")
    offered = present_categories(layer, "property_type", MAP_TYPES)
    shown = layer.where(F.col("property_type").isin(offered))
    replace_table(map_areas(shown, features), name, root, partition_by=["property_type"], file_format="text")

    located = centroids.where("lat IS NOT NULL AND lon IS NOT NULL").select("municipality_code").distinct()
    unmapped = metrics.withColumn("municipality_code", F.col("municipality_code").cast("string")).join(located, "municipality_code", "left_anti")
    count = F.count(F.lit(1))
    menu = shown.groupBy("property_type").agg(count.alias("n_markers"), F.first("price_min").alias("price_min"), F.first("price_max").alias("price_max"))
    menu = menu.join(unmapped.groupBy("property_type").agg(count.alias("n_unmapped")), "property_type", "left")
    menu = menu.join(metrics.sparkSession.table(name).groupBy("property_type").agg(count.alias("n_areas")), "property_type", "left")
    position = F.array_position(F.lit(offered) if offered else F.array().cast("array<string>"), F.col("property_type"))
    return menu.select(
        "property_type",
        position.alias("position"),
        (position == 1).alias("shown_first"),
        "n_markers",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_unmapped", "n_areas")],
        "price_min",
        "price_max",
    )
