"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Every job reads the raw tables (``sales_sheet``, ``area_codes``,
``boundary_features``, ``publications``) from ``base_dir`` and derives what it
needs from them with Spark, so its work grows with the inputs. Jobs return
lazy DataFrames except those that store tables, which return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat import schemas
from immostat.operators import hierarchy, paths, ranking, revisions
from immostat.operators.joins import STREAMED_PARTITIONS
from immostat.plans import areas, deliveries, estimates, geo, market, neighbours, profiles, refresh, reports
from immostat.plans.staging import sales_rows, stage_area_codes, stage_sales, unpivot_blocks
from immostat.queries import REPORTS, stored_query
from immostat.sources import catalog, tables
from immostat.streaming import incremental

# A sheet row holds the facts of all property types for one municipality and quarter.
ROW_KEY = ["refnis", "municipality", "year", "quarter"]
FACT_KEY = [*ROW_KEY, "property_type"]
# The block that the house price reports read.
HOUSES = tuple(block for block in schemas.PROPERTY_BLOCKS if block[0] == "house_all")
PREVIEW_ROWS = 5
RANDOM_ROWS = 5
RANDOM_SEED = 20240101
# Sheet rows that one task merges in memory; four facts come from each.
MERGED_ROWS = 100_000

# Stored query run by ``sql_query`` when no text is given: house sales and
# mean median price per region and year.
DEFAULT_QUERY = """
SELECT region_name_fr, year,
       SUM(n_transactions) AS total_transactions,
       AVG(median_price) AS avg_median_price
FROM int_transaction
WHERE property_type = 'house_all'
GROUP BY region_name_fr, year
"""


def _root(spark: SparkSession, base_dir: str) -> str:
    """Where the tables made from ``base_dir`` are stored."""
    return catalog.source_root(spark, base_dir)


# Staging and enrichment


def staged_facts(spark: SparkSession, base_dir: str, blocks=schemas.PROPERTY_BLOCKS, measures=schemas.BLOCK_MEASURES) -> DataFrame:
    """Long fact rows of the given property-type blocks and measures, straight from the sheet."""
    return stage_sales(tables.sales_sheet(spark, base_dir), blocks=blocks, measures=measures)


def staged_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed code-list nodes of every level, straight from the code list."""
    return stage_area_codes(tables.area_codes(spark, base_dir))


def enriched_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged facts with the four hierarchy levels in three languages."""
    return refresh.enriched_rows(sales_rows(tables.sales_sheet(spark, base_dir)), flatten_hierarchy(spark, base_dir))


def report_figures(spark: SparkSession, base_dir: str, blocks=schemas.PROPERTY_BLOCKS, measures=schemas.BLOCK_MEASURES) -> DataFrame:
    """Sums that the reports add up: one row per area code and property type, then its names."""
    sums = reports.figures(staged_facts(spark, base_dir, blocks, measures), ["refnis"])
    return hierarchy.attach_hierarchy(sums, flatten_hierarchy(spark, base_dir))


def stg_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the long fact table, one row per sheet data row and property type, and return it."""
    refresh.store_staged_sales(sales_rows(tables.sales_sheet(spark, base_dir), kept=["sheet_row_id"]), _root(spark, base_dir))
    return spark.table("stg_transaction")


def stg_transaction_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged facts that also carry a year and a trimmed quarter."""
    return stage_sales(tables.sales_sheet(spark, base_dir), strict=True)


def stg_refnis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the typed code-list nodes of every level and return them."""
    return refresh.store(staged_nodes(spark, base_dir), "stg_refnis", _root(spark, base_dir))


def flatten_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per municipality node with its district, province and region."""
    return hierarchy.flatten_hierarchy(staged_nodes(spark, base_dir))


def int_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the staged facts enriched with the four hierarchy levels and return them."""
    return refresh.store(enriched_facts(spark, base_dir), "int_transaction", _root(spark, base_dir))


# Reports over the enriched facts


def missing_data_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.missing_data_pct(report_figures(spark, base_dir, measures=["n_transactions"]))


def top_price_per_district(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_price_per_district(report_figures(spark, base_dir, HOUSES))


def intra_year_variation(spark: SparkSession, base_dir: str) -> DataFrame:
    spreads = reports.yearly_spread(staged_facts(spark, base_dir, HOUSES), ["refnis"])
    return reports.intra_year_variation(hierarchy.attach_hierarchy(spreads, flatten_hierarchy(spark, base_dir)))


def largest_district_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.largest_district_gap(report_figures(spark, base_dir, HOUSES))


def widest_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.widest_iqr(report_figures(spark, base_dir, HOUSES))


def sales_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sales_share(report_figures(spark, base_dir, HOUSES))


def top_price_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_price_overall(report_figures(spark, base_dir, HOUSES))


def yearly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.yearly_trend(stage_sales(tables.sales_sheet(spark, base_dir), strict=True, blocks=HOUSES))


def missing_data_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.missing_data_matrix(missing_data_pct(spark, base_dir))


def district_price_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.district_price_order(top_price_per_district(spark, base_dir))


def variation_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.variation_leaders(intra_year_variation(spark, base_dir))


def district_gap_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.district_gap_extremes(largest_district_gap(spark, base_dir))


def district_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.district_concentration(sales_share(spark, base_dir))


def missing_pct_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.missing_pct_box_stats(missing_data_pct(spark, base_dir))


def map_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.map_metrics(report_figures(spark, base_dir, measures=["n_transactions", "median_price"]))


# Geography


def boundary_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.boundary_properties(tables.boundary_features(spark, base_dir))


def boundary_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.boundary_centroids(tables.boundary_features(spark, base_dir))


def load_boundary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of GeoJSON files into one row per municipal boundary, ready for maps."""
    return geo.load_boundaries(tables.feature_collections(spark, folder))


def map_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.map_layer(map_metrics(spark, base_dir), boundary_centroids(spark, base_dir))


def publish_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the municipal price map as GeoJSON, one folder per property type, and return its menu."""
    return geo.publish_map(map_metrics(spark, base_dir), boundary_centroids(spark, base_dir), tables.boundary_features(spark, base_dir))


# Figures per area and over deliveries


def _facts_of_rows(rows: DataFrame) -> DataFrame:
    return unpivot_blocks(rows, kept=["source_file"])


def _merge_tasks(spark: SparkSession, base_dir: str) -> int:
    """How many tasks merge the deliveries, so that each gets about ``MERGED_ROWS`` sheet rows.

    There are no more than a shuffle can write without holding the rows in memory, unless the session asks for more.
    """
    most = max(STREAMED_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return min(most, max(spark.sparkContext.defaultParallelism, -(-tables.sales_sheet(spark, base_dir).count() // MERGED_ROWS)))


def latest_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The facts of the latest delivered file for each municipality, quarter and property type."""
    sheet = tables.sales_sheet(spark, base_dir)
    n_tasks = max(spark.sparkContext.defaultParallelism, -(-sheet.count() // MERGED_ROWS))
    rows = sales_rows(sheet, kept=["source_file"])
    return revisions.latest_revision(
        rows, tables.publications(spark, base_dir), ROW_KEY, together=["refnis", "municipality"], spread=_facts_of_rows, n_tasks=n_tasks
    )


def area_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly sales and prices of every area, from the latest revision of each figure."""
    return areas.area_totals(latest_facts(spark, base_dir), staged_nodes(spark, base_dir), area_ancestor_paths(spark, base_dir))


def price_evolution(spark: SparkSession, base_dir: str) -> DataFrame:
    return areas.price_evolution(area_totals(spark, base_dir))


def price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.price_index(latest_facts(spark, base_dir), area_ancestor_paths(spark, base_dir))


def market_phases(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.market_phases(price_index(spark, base_dir))


def nearby_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    sums = reports.figures(staged_facts(spark, base_dir, measures=["n_transactions", "median_price"]), ["refnis"])
    return neighbours.nearby_prices(sums, boundary_centroids(spark, base_dir))


def fill_missing_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current facts with a price in every row: the published one, or an estimate."""
    return estimates.fill_missing_prices(latest_facts(spark, base_dir))


def check_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report on every delivered workbook, and store the cells that staging would lose as table ``lost_cells``."""
    cells = tables.sales_sheet(spark, base_dir)
    found = deliveries.lost_cells(cells)
    catalog.replace_table(found, "lost_cells", unlisted="source_file")
    lost = spark.read.schema(found.schema).parquet(catalog.location_of(spark, "lost_cells"))
    return deliveries.check_deliveries(cells, lost, tables.publications(spark, base_dir))


def revision_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = stage_sales(tables.sales_sheet(spark, base_dir), strict=True, keep_source=True)
    return deliveries.revision_impact(staged, tables.publications(spark, base_dir), _merge_tasks(spark, base_dir))


# Profiles and spot checks


def column_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.fact_completeness(staged_facts(spark, base_dir))


def nullity_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.fact_nullity_patterns(staged_facts(spark, base_dir))


def code_list_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.code_list_completeness(staged_nodes(spark, base_dir))


def quarter_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.quarter_coverage(stg_transaction_strict(spark, base_dir))


def area_level_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.area_level_gaps(staged_nodes(spark, base_dir))


def level_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.level_value_counts(staged_nodes(spark, base_dir))


def unmatched_fact_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.unmatched_fact_codes(staged_facts(spark, base_dir), staged_nodes(spark, base_dir))


def duplicate_area_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.duplicate_area_codes(staged_nodes(spark, base_dir))


def area_ancestor_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return paths.ancestor_paths(staged_nodes(spark, base_dir))


def random_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw staged rows first and enrich only those; a code listed twice may double them, so draw again."""
    drawn = ranking.random_rows(staged_facts(spark, base_dir), RANDOM_ROWS, RANDOM_SEED)
    return ranking.random_rows(hierarchy.enrich_facts(drawn, flatten_hierarchy(spark, base_dir)), RANDOM_ROWS, RANDOM_SEED)


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    sheet = tables.sales_sheet(spark, base_dir).where(F.col("sheet_name") == F.lit(schemas.DATA_SHEET))
    return ranking.preview_rows(sheet, ["source_file", "row_index"], PREVIEW_ROWS)


def latest_revision_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the staged facts into the source's table of current facts: restated quarters replace older ones."""
    rows = sales_rows(tables.sales_sheet(spark, base_dir), kept=["source_file"])
    return revisions.upsert_current_facts(
        rows, tables.publications(spark, base_dir), FACT_KEY, name=f"current_facts_{catalog.source_tag(base_dir)}", row_key=ROW_KEY, spread=_facts_of_rows,
        n_tasks=_merge_tasks(spark, base_dir),
    )


def sql_query(spark: SparkSession, base_dir: str, text: str = DEFAULT_QUERY) -> DataFrame:
    """Run ``text`` over the base tables and marts; it may also name a stored report or a file ending in ``.sql``.

    Tables stored from ``base_dir`` are read as they are; those not stored, or stored from another
    source, are derived from ``base_dir``.
    """
    if text in REPORTS:
        text = stored_query(text)
    elif text.endswith(".sql"):
        text = spark.read.text(text, wholetext=True).first()[0]
    facts = enriched_facts(spark, base_dir)
    views = {
        "stg_transaction": staged_facts(spark, base_dir),
        "stg_refnis": staged_nodes(spark, base_dir),
        "int_transaction": facts,
        "boundary_centroids": boundary_centroids(spark, base_dir),
        **refresh.mart_frames(facts),
    }
    return catalog.sql_query(spark, text, {name: df for name, df in views.items() if not catalog.is_made_from(spark, name, base_dir)})


# Stored tables and streams


def run_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.run_etl(spark, tables.sales_sheet(spark, base_dir), tables.area_codes(spark, base_dir), _root(spark, base_dir))


def quarterly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.quarterly_refresh(spark, tables.sales_sheet(spark, base_dir), tables.area_codes(spark, base_dir), _root(spark, base_dir))


def run_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the six numbered reports from their stored queries and keep each as a table."""
    return refresh.run_analysis(enriched_facts(spark, base_dir), _root(spark, base_dir))


def marts_missing_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.store(missing_data_pct(spark, base_dir), "marts_missing_pct", _root(spark, base_dir))


def marts_house_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.store(top_price_per_district(spark, base_dir), "marts_house_avg", _root(spark, base_dir))


def marts_house_var(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.store(refresh.variation_mart(intra_year_variation(spark, base_dir)), "marts_house_var", _root(spark, base_dir))


def incremental_stage_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the sheet rows that are new since the last run to table ``stg_transaction`` and return it."""
    return incremental.append_new_rows(spark, tables.table_path(base_dir, "sales_sheet"), base_dir)
