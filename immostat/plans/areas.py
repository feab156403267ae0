"""Figures per area of the code list, from municipality up to region, and their long-run trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.functions.exprs import percentage
from immostat.plans.staging import STAGED_CODES_CTE, STAGED_SALES_SOURCE_CTE

# Means of equal prices over different numbers of quarters differ by rounding alone; a relative spread below this is none.
ROUNDING_SPREAD = 1e-12


def area_totals(facts: DataFrame, nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Yearly facts, sales and mean price of every area and property type.

    A fact counts for its municipality and once for every area above it on
    ``paths``; facts whose code is no area count for the area NULL. The facts are
    reduced to one row per municipality, year and type before they are dealt to the areas,
    so a region's size does not matter. That moves nothing if ``facts`` have each
    municipality in one partition.
    """
    keys = ["year", "property_type"]
    by_place = facts.groupBy("refnis", "municipality", *keys).agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.sum("n_transactions").alias("sales"),
        F.sum("median_price").alias("price_sum"),
        F.count("median_price").alias("n_prices"),
    )
    areas = paths.select("refnis", F.array_distinct(F.array_prepend("path", F.col("refnis"))).alias("areas"))
    dealt = by_place.join(areas, "refnis", "left").select("*", F.explode_outer("areas").alias("area_code"))
    totals = dealt.groupBy("area_code", *keys).agg(
        F.sum("n_facts").alias("n_facts"),
        F.sum("sales").alias("total_transactions"),
        F.try_divide(F.sum("price_sum"), F.sum("n_prices").cast("double")).alias("avg_median_price"),
    )
    names = nodes.groupBy(F.col("refnis").alias("area_code")).agg(F.min("lvl_refnis").alias("lvl_refnis"), F.min("name_fr").alias("name_fr"))
    return totals.join(names, "area_code", "left").select(
        "area_code", "lvl_refnis", "name_fr", *keys, "n_facts", "total_transactions", "avg_median_price"
    )


def _varies(c: Column) -> Column:
    return F.max(c) - F.min(c) > F.lit(ROUNDING_SPREAD) * F.greatest(F.abs(F.max(c)), F.abs(F.min(c)))


def price_evolution(totals: DataFrame) -> DataFrame:
    """Price change, yearly slope and price-sales correlation per area and property type.

    Sales are taken per fact, so that years with missing quarters compare with full
    ones. A figure that needs two years, or two that differ, is NULL without them.
    """
    year, price = F.col("year").cast("double"), F.col("avg_median_price")
    sales = F.try_divide(F.col("total_transactions").cast("double"), F.col("n_facts").cast("double"))
    sold_price = F.when(sales.isNotNull(), price)
    trend = totals.where("area_code IS NOT NULL AND year IS NOT NULL AND avg_median_price IS NOT NULL").groupBy("area_code", "property_type").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("avg_median_price", "year").alias("first_price"),
        F.max_by("avg_median_price", "year").alias("last_price"),
        F.try_divide(F.covar_pop(price, year), F.var_pop(year)).alias("yearly_slope"),
        F.when(
            _varies(sold_price) & _varies(sales), F.try_divide(F.covar_pop(sold_price, sales), F.stddev_pop(sold_price) * F.stddev_pop(sales))
        ).alias("price_sales_correlation"),
    )
    change = percentage(F.col("last_price") - F.col("first_price"), "first_price").alias("change_pct")
    return trend.select("area_code", "property_type", "n_years", "first_year", "last_year", change, "yearly_slope", "price_sales_correlation")


# Reference SQL (DuckDB dialect) over the raw tables; tests compare the Spark plans with it.
AREA_TOTALS_CTES = f"""WITH RECURSIVE {STAGED_SALES_SOURCE_CTE}, {STAGED_CODES_CTE},
latest AS (
  SELECT DISTINCT * EXCLUDE (place) FROM (
    SELECT s.*, rank() OVER (PARTITION BY refnis, municipality, year, quarter, property_type
                             ORDER BY modified_at DESC NULLS LAST, source_file DESC) AS place
    FROM staged_with_source s
    LEFT JOIN (SELECT file_path, max(modified_at) AS modified_at FROM publications GROUP BY 1) ON file_path = source_file)
  WHERE place = 1
),
links AS (SELECT refnis, min(sup_refnis) AS up, min(lvl_refnis) AS lvl_refnis, min(name_fr) AS name_fr FROM stg_refnis GROUP BY refnis),
above AS (
  SELECT refnis, refnis AS area FROM links
  UNION
  SELECT a.refnis, l.up FROM above a JOIN links l ON l.refnis = a.area JOIN links p ON p.refnis = l.up
),
area_totals AS (
  SELECT a.area AS area_code, n.lvl_refnis, n.name_fr, f.year, f.property_type, count(*) AS n_facts,
         sum(n_transactions) AS total_transactions, avg(median_price) AS avg_median_price
  FROM latest f LEFT JOIN above a ON a.refnis = f.refnis LEFT JOIN links n ON n.refnis = a.area
  GROUP BY ALL
)"""
AREA_TOTALS_SQL = f"{AREA_TOTALS_CTES} SELECT * FROM area_totals"

PRICE_EVOLUTION_SQL = f"""{AREA_TOTALS_CTES},
priced AS (
  SELECT *, CASE WHEN total_transactions IS NOT NULL THEN avg_median_price END AS sold_price, total_transactions / n_facts AS sales
  FROM area_totals WHERE area_code IS NOT NULL AND year IS NOT NULL AND avg_median_price IS NOT NULL
)
SELECT area_code, property_type, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN arg_min(avg_median_price, year) <> 0
            THEN 100 * (arg_max(avg_median_price, year) / arg_min(avg_median_price, year) - 1) END AS change_pct,
       CASE WHEN count(*) > 1 THEN regr_slope(avg_median_price, year) END AS yearly_slope,
       CASE WHEN max(sold_price) - min(sold_price) > {ROUNDING_SPREAD} * max(sold_price) AND min(sales) < max(sales)
            THEN corr(sold_price, sales) END AS price_sales_correlation
FROM priced GROUP BY area_code, property_type"""
