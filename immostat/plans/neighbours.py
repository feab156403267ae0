"""Prices of the nearest municipalities, whatever district they belong to."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat.functions.exprs import percentage
from immostat.plans.staging import STAGED_SALES_CTE
from immostat.sources.catalog import kept

EARTH_RADIUS_KM = 6371.0
NEIGHBOURS = 10
AXES = ("x", "y", "z")


def _cell(axis: str, side: float) -> Column:
    return F.floor(F.col(axis) / F.lit(side))


def nearest_places(places: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest others of each place of the same ``kind``: rows (kind, id, other, distance_km).

    ``places`` has kind, id, lat and lon. They are put on a unit sphere that is cut into cubes.
    What lies within a cube's side of a place is in its own cube or one next to it, so a
    place with enough neighbours at that distance is done. The others look again in cubes twice
    as wide. The first cubes are small enough to hold a few places each. Equal distances go
    by the smaller id.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    sphere = places.select("kind", "id", lat.alias("lat"), lon.alias("lon"), (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    sphere = kept(sphere, "places")
    spans = sphere.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), F.greatest(*(F.max(a) - F.min(a) for a in AXES)).alias("span"))
    n, span = spans.agg(F.max("n"), F.max("span")).first()
    found, waiting = None, sphere
    side = max((span or 0.0) / math.sqrt(n or 1), 1e-6)
    while True:
        cells = [_cell(a, side).alias(f"cell_{a}") for a in AXES]
        steps = F.array(*(F.lit(step) for step in (-1, 0, 1)))
        around = waiting.select("kind", "id", "lat", "lon", *cells)
        for a in AXES:
            around = around.withColumn("step", F.explode(steps)).withColumn(f"cell_{a}", F.col(f"cell_{a}") + F.col("step")).drop("step")
        others = sphere.select("kind", *cells, F.col("id").alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
        haversine = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), 2)
        distance = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(haversine)))
        # Never by broadcast: each waiting place stands in 27 cubes, which file sizes don't tell.
        pairs = around.join(others.hint("merge"), ["kind", *(f"cell_{a}" for a in AXES)]).where("id <> other").select("kind", "id", "other", distance.alias("distance_km"))
        # A chord as long as a cube's side, as a distance on the ground. Only what lies within it can tell that a place is done.
        reach = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, side / 2)) if side < 2 else math.inf
        if reach < math.inf:
            pairs = pairs.where(F.col("distance_km") < reach)
        of_place = Window.partitionBy("kind", "id")
        near = pairs.withColumn("place", F.row_number().over(of_place.orderBy("distance_km", "other"))).where(F.col("place") <= k)
        near = kept(near.withColumn("n_within", F.count(F.lit(1)).over(of_place)), "near")
        done = near if reach == math.inf else near.where(F.col("n_within") == k)
        found = done if found is None else found.union(done)
        if reach == math.inf:
            return found.select("kind", "id", "other", "distance_km")
        waiting = kept(waiting.join(done.select("kind", "id").distinct(), ["kind", "id"], "left_anti"), "waiting")
        if waiting.isEmpty():
            return found.select("kind", "id", "other", "distance_km")
        side = min(2.0, 2 * side) if waiting.limit(k + 1).count() > k else 2.0


def nearby_prices(sums: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compare each municipality's mean price with that of its nearest ones, per property type.

    ``sums`` are report figures per ``refnis`` and property type. A municipality lies at the
    centroid of its first boundary feature that has one.
    """
    placed = centroids.where("lat IS NOT NULL AND lon IS NOT NULL").groupBy(F.col("municipality_code").alias("code")).agg(F.min_by(F.struct("lat", "lon"), "feature_id").alias("at"))
    priced = sums.where("n_prices > 0").select("refnis", "property_type", (F.col("price_sum") / F.col("n_prices")).alias("avg_median_price"))
    priced = kept(priced.join(placed, F.col("refnis").cast("string") == F.col("code")).select("refnis", "property_type", "avg_median_price", "at.*"), "priced-places")
    near = nearest_places(priced.select(F.col("property_type").alias("kind"), F.col("refnis").alias("id"), "lat", "lon"))
    others = priced.select(F.col("property_type").alias("kind"), F.col("refnis").alias("other"), F.col("avg_median_price").alias("price"))
    nearby = near.join(others, ["kind", "other"]).groupBy(F.col("kind").alias("property_type"), F.col("id").alias("refnis")).agg(
        F.count(F.lit(1)).alias("n_neighbours"), F.avg("price").alias("nearby_price"), F.max("distance_km").alias("reach_km")
    )
    gap = percentage(F.col("avg_median_price") - F.col("nearby_price"), "nearby_price")
    return priced.join(nearby, ["refnis", "property_type"], "left").select(
        "refnis", "property_type", "avg_median_price", F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"), "nearby_price", gap.alias("gap_pct"), "reach_km"
    )


# Reference SQL (DuckDB dialect) over the staged sales and a table ``centroids``; tests compare the Spark plan with it.
NEARBY_PRICES_SQL = f"""WITH {STAGED_SALES_CTE},
placed AS (SELECT municipality_code, arg_min(lat, feature_id) AS lat, arg_min(lon, feature_id) AS lon FROM centroids WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1),
priced AS (
  SELECT refnis, property_type, avg(median_price) AS price, any_value(lat) AS lat, any_value(lon) AS lon
  FROM stg_transaction JOIN placed ON municipality_code = refnis::VARCHAR WHERE n_transactions >= 50
  GROUP BY ALL HAVING avg(median_price) IS NOT NULL
),
pairs AS (
  SELECT a.refnis, a.property_type, b.price, b.refnis AS other,
         2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS km
  FROM priced a JOIN priced b ON b.property_type = a.property_type AND b.refnis <> a.refnis
),
near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY refnis, property_type ORDER BY km, other) <= {NEIGHBOURS})
SELECT a.refnis, a.property_type, any_value(a.price) AS avg_median_price, count(n.other) AS n_neighbours, avg(n.price) AS nearby_price,
       CASE WHEN avg(n.price) <> 0 THEN 100 * (any_value(a.price) / avg(n.price) - 1) END AS gap_pct, max(km) AS reach_km
FROM priced a LEFT JOIN near n USING (refnis, property_type) GROUP BY ALL"""
