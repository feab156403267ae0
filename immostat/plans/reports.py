"""Analytical reports over the sales facts and the area hierarchy.

"Reliable houses" are rows with property type ``house_all`` and at least 50
sales, tested per quarterly row before grouping. Reports group by French
names, not codes: facts without a matched node form one group with NULL names.

Facts are summed per area code before names are attached, and reports add those
sums up by name. The join thus sees one row per code and property type, however
many facts there are and however large the code list is; a code listed twice
doubles its sums, as it would double its facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat import schemas
from immostat.functions.exprs import label_with_context, percentage, round_half_away
from immostat.operators.ranking import (
    asc_nulls_last,
    desc_nulls_first,
    position_in_order,
    top_k,
    top_n_per_group,
)
from immostat.operators.hierarchy import ENRICHED_FACTS_CTE, FLAT_HIERARCHY_CTE
from immostat.operators.stats import box_stats, coefficient_of_variation, filter_reliable
from immostat.plans.staging import STAGED_CODES_CTE, STAGED_SALES_CTE, STAGED_SALES_STRICT_CTE

MIN_SALES = 50
HOUSES = "house_all"


# Names that reports group municipalities by.
NAMES = ("municipality_name_fr", "district_name_fr")


def figures(facts: DataFrame, keys: Sequence[str], min_n: int = MIN_SALES) -> DataFrame:
    """Sums and counts per ``keys`` and property type, from which every report but the variation is made.

    Prices and their spreads are those of rows with at least ``min_n`` sales.
    """
    n = F.col("n_transactions")
    price, spread = (F.when(n >= min_n, value) for value in (F.col("median_price"), F.col("price_q3") - F.col("price_q1")))
    return facts.groupBy(*keys, "property_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(n.isNull()).alias("n_unknown"),
        F.count_if(n < min_n).alias("n_few"),
        F.count_if(n >= min_n).alias("n_reliable"),
        F.sum(n).alias("sales"),
        F.sum(F.when(n >= min_n, n)).alias("reliable_sales"),
        F.sum(price).alias("price_sum"),
        F.count(price).alias("n_prices"),
        F.sum(spread).alias("spread_sum"),
        F.count(spread).alias("n_spreads"),
    )


def _mean(total: str, count: str) -> Column:
    """The mean of what was summed to ``total``, over all rows of a group."""
    return F.try_divide(F.sum(total), F.sum(count).cast("double"))


def _reliable_houses(sums: DataFrame) -> DataFrame:
    return sums.where((F.col("property_type") == F.lit(HOUSES)) & (F.col("n_reliable") > 0))


def missing_data_pct(sums: DataFrame) -> DataFrame:
    """Per property type and district: rows with no count, with too few sales, and their share."""
    agg = sums.groupBy("property_type", F.col("district_name_fr").alias("district")).agg(
        F.sum("n_rows").alias("total_periods"), F.sum("n_unknown").alias("no_data"), F.sum("n_few").alias("insufficient_data")
    )
    missing = F.col("no_data") + F.col("insufficient_data")
    return agg.select("*", missing.alias("missing_count"), round_half_away(percentage(missing, F.col("total_periods")), 2).alias("missing_percentage"))


def top_price_per_district(sums: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` municipalities per district with the highest mean quarterly median house price."""
    means = _reliable_houses(sums).groupBy(F.col("district_name_fr").alias("district"), "municipality_name_fr").agg(
        _mean("price_sum", "n_prices").alias("avg_median_price")
    )
    ranked = top_n_per_group(means, ["district"], "avg_median_price", ["municipality_name_fr", "district"], n)
    return ranked.select(
        "district",
        "municipality_name_fr",
        round_half_away("avg_median_price", 0).alias("avg_median_price"),
        "rank",
    )


def yearly_spread(facts: DataFrame, keys: Sequence[str], min_n: int = MIN_SALES) -> DataFrame:
    """Number, mean and squared deviations of reliable house prices per ``keys`` and year."""
    return filter_reliable(facts, min_n, HOUSES).groupBy(*keys, "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("median_price").alias("n_prices"),
        F.avg("median_price").alias("mean_price"),
        (F.var_pop("median_price") * F.count("median_price")).alias("deviation"),
    )


def intra_year_variation(spreads: DataFrame) -> DataFrame:
    """Within-year coefficient of variation of house prices, averaged over years, in percent.

    A municipality-year needs two rows (rows with NULL price count); years
    whose ratio is NULL (fewer than two prices, zero mean) are left out. Codes that
    share a name are one municipality: its deviations are theirs and those of their means.
    """
    yearly = spreads.groupBy(*NAMES, "year").agg(
        F.sum("n_rows").alias("_rows"), coefficient_of_variation("n_prices", "mean_price", "deviation").alias("_cv")
    )
    return yearly.where((F.col("_rows") >= 2) & F.col("_cv").isNotNull()).groupBy(*NAMES).agg(
        round_half_away(F.lit(100.0) * F.avg("_cv"), 2).alias("avg_cv_pct")
    )


def largest_district_gap(sums: DataFrame) -> DataFrame:
    """Per district, the municipality whose mean house price is furthest from the district mean.

    The district mean is the plain mean of all reliable quarterly medians of the
    district, carried as a sum and a count. Ties keep several rows.
    """
    reliable = _reliable_houses(sums).where(F.col("district_name_fr").isNotNull())
    muni = reliable.groupBy(F.col("district_name_fr").alias("district"), "municipality_name_fr").agg(
        F.sum("price_sum").alias("_sum"), F.sum("n_prices").alias("_cnt")
    )
    in_district = Window.partitionBy("district")
    gaps = muni.select(
        "district",
        "municipality_name_fr",
        F.try_divide(F.col("_sum"), F.col("_cnt").cast("double")).alias("muni_median"),
        F.try_divide(F.sum("_sum").over(in_district), F.sum("_cnt").over(in_district).cast("double")).alias(
            "district_median"
        ),
    ).withColumn("diff_abs", F.abs(F.col("muni_median") - F.col("district_median")))
    best = gaps.withColumn("_max", F.max("diff_abs").over(in_district)).where(F.col("diff_abs") == F.col("_max"))
    return best.select(
        "district",
        "municipality_name_fr",
        round_half_away("muni_median", 0).alias("muni_median"),
        round_half_away("district_median", 0).alias("district_median"),
        round_half_away("diff_abs", 0).alias("diff_abs"),
    )


def widest_iqr(sums: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` municipalities with the widest mean interquartile house price range."""
    spread = _reliable_houses(sums).groupBy(*NAMES).agg(round_half_away(_mean("spread_sum", "n_spreads"), 0).alias("avg_iqr"))
    return top_k(
        spread,
        [desc_nulls_first("avg_iqr"), asc_nulls_last("municipality_name_fr"), asc_nulls_last("district_name_fr")],
        k,
    )


def sales_share(sums: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` municipalities per district with most house sales, and their share of the district.

    No sales threshold. Shares are computed before the rank filter, against the
    district total aggregated from the municipal sums.
    """
    houses = sums.where((F.col("property_type") == F.lit(HOUSES)) & F.col("district_name_fr").isNotNull())
    muni = houses.groupBy(F.col("district_name_fr").alias("district"), "municipality_name_fr").agg(F.sum("sales").alias("muni_sales"))
    totals = muni.withColumn("district_total_sales", F.sum("muni_sales").over(Window.partitionBy("district")))
    shares = totals.withColumn(
        "sales_pct", round_half_away(percentage("muni_sales", "district_total_sales"), 2)
    )
    ranked = top_n_per_group(shares, ["district"], "muni_sales", ["municipality_name_fr"], n)
    return ranked.select(
        "district",
        "municipality_name_fr",
        F.col("muni_sales").cast("bigint").alias("muni_sales"),
        F.col("district_total_sales").cast("bigint").alias("district_total_sales"),
        "sales_pct",
        "rank",
    )


def top_price_overall(sums: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most expensive municipalities overall by mean quarterly median house price."""
    means = _reliable_houses(sums).groupBy("district_name_fr", "municipality_name_fr").agg(
        round_half_away(_mean("price_sum", "n_prices"), 0).alias("avg_median_price")
    )
    return top_k(
        means,
        [desc_nulls_first("avg_median_price"), asc_nulls_last("municipality_name_fr"), asc_nulls_last("district_name_fr")],
        k,
    )


def yearly_trend(strict_facts: DataFrame) -> DataFrame:
    """Total house sales and mean median house price per year (strictly staged facts, no threshold)."""
    houses = strict_facts.where(F.col("property_type") == F.lit(HOUSES))
    return houses.groupBy("year").agg(
        F.coalesce(F.sum("n_transactions"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.avg("median_price").alias("avg_median_price"),
    )


def missing_data_matrix(missing: DataFrame, property_types=schemas.PROPERTY_TYPES) -> DataFrame:
    """Missing-data share as a district by property type table; a repeated pair is an error."""
    cats = sorted(property_types)
    wide = missing.groupBy("district").pivot("property_type", cats).agg(
        F.when(F.count(F.lit(1)) > 1, F.raise_error(F.lit("repeated district and property type pair")))
        .otherwise(F.first("missing_percentage"))
        .cast("double")
    )
    return wide.select("district", *cats)


def district_price_order(top_prices: DataFrame) -> DataFrame:
    """Districts ordered by the summed rounded prices of their top municipalities."""
    sums = top_prices.where(F.col("district").isNotNull()).groupBy("district").agg(
        F.coalesce(F.sum("avg_median_price"), F.lit(0.0)).alias("top_price_sum")
    )
    return position_in_order(sums, [F.col("top_price_sum").desc(), F.col("district").asc()])


def variation_leaders(variation: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` municipalities with the highest within-year variation, labelled."""
    leaders = top_k(
        variation,
        [desc_nulls_first("avg_cv_pct"), asc_nulls_last("municipality_name_fr"), asc_nulls_last("district_name_fr")],
        k,
    )
    return leaders.withColumn("label", label_with_context("municipality_name_fr", "district_name_fr"))


def district_gap_extremes(gaps: DataFrame, top: int = 15, bottom: int = 20) -> DataFrame:
    """The ``top`` largest and ``bottom`` smallest district gaps, labelled; a row may be on both sides."""
    order = [F.col("diff_abs").desc_nulls_first(), asc_nulls_last("district"), asc_nulls_last("municipality_name_fr")]
    reverse = [
        F.col("diff_abs").asc_nulls_last(),
        F.col("district").desc_nulls_first(),
        F.col("municipality_name_fr").desc_nulls_first(),
    ]
    largest = gaps.orderBy(*order).limit(top).withColumn("side", F.lit("largest"))
    smallest = gaps.orderBy(*reverse).limit(bottom).withColumn("side", F.lit("smallest"))
    both = largest.unionByName(smallest)
    return both.select(*gaps.columns, label_with_context("municipality_name_fr", "district").alias("label"), "side")


def district_concentration(shares: DataFrame) -> DataFrame:
    """Districts ordered by the sales share of their leading municipality."""
    leaders = shares.where(F.col("rank") == 1).select("district", "sales_pct")
    return position_in_order(leaders, [F.col("sales_pct").desc_nulls_last(), F.col("district").asc()])


def map_metrics(sums: DataFrame) -> DataFrame:
    """Unrounded mean price and total sales per municipality and property type (50+ sales rows)."""
    keys = ["municipality_name_fr", "municipality_code", F.col("district_name_fr").alias("district"), "property_type"]
    return sums.where("n_reliable > 0").groupBy(*keys).agg(
        _mean("price_sum", "n_prices").alias("avg_median_price"), F.sum("reliable_sales").alias("n_transactions")
    ).select("municipality_name_fr", "municipality_code", "district", "avg_median_price", "n_transactions", "property_type")


def missing_pct_box_stats(missing: DataFrame) -> DataFrame:
    """Box-plot figures of district missing-data shares, per property type."""
    return box_stats(missing, "property_type", "missing_percentage").select(
        "property_type", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers", "n_values"
    )


# Reference SQL (DuckDB dialect) over the raw tables, stating what each report
# returns; tests compare the Spark plans with it.


def _sql_round(x: str, scale: int) -> str:
    """Half away from zero after taking the value to 15 significant digits."""
    return f"CAST(round(TRY_CAST(printf('%.14e', {x}) AS DECIMAL(38,12)), {scale}) AS DOUBLE)"


_ENRICHED = f"WITH {STAGED_SALES_CTE}, {STAGED_CODES_CTE}, {FLAT_HIERARCHY_CTE}, {ENRICHED_FACTS_CTE}"
_RELIABLE = f"property_type = '{HOUSES}' AND n_transactions >= {MIN_SALES}"

_MISSING_DATA_PCT_CTE = f"""missing_data_pct AS (
  SELECT property_type, district, total_periods, no_data, insufficient_data,
         no_data + insufficient_data AS missing_count,
         {_sql_round('100.0 * (no_data + insufficient_data) / total_periods', 2)} AS missing_percentage
  FROM (SELECT property_type, district_name_fr AS district, count(*) AS total_periods,
               count(*) FILTER (WHERE n_transactions IS NULL) AS no_data,
               count(*) FILTER (WHERE n_transactions < {MIN_SALES}) AS insufficient_data
        FROM int_transaction GROUP BY ALL)
)"""
MISSING_DATA_PCT_SQL = f"{_ENRICHED}, {_MISSING_DATA_PCT_CTE} SELECT * FROM missing_data_pct"

_TOP_PRICE_PER_DISTRICT_CTE = f"""top_price_per_district AS (
  SELECT district, municipality_name_fr, {_sql_round('avg_median_price', 0)} AS avg_median_price, rank
  FROM (SELECT *, row_number() OVER (PARTITION BY district ORDER BY avg_median_price DESC NULLS FIRST,
                                     municipality_name_fr ASC NULLS LAST, district ASC NULLS LAST) AS rank
        FROM (SELECT district_name_fr AS district, municipality_name_fr, avg(median_price) AS avg_median_price
              FROM int_transaction WHERE {_RELIABLE} GROUP BY ALL))
  WHERE rank <= 3
)"""
TOP_PRICE_PER_DISTRICT_SQL = f"{_ENRICHED}, {_TOP_PRICE_PER_DISTRICT_CTE} SELECT * FROM top_price_per_district"

_INTRA_YEAR_VARIATION_CTE = f"""intra_year_variation AS (
  SELECT municipality_name_fr, district_name_fr, {_sql_round('100.0 * avg(cv)', 2)} AS avg_cv_pct
  FROM (SELECT municipality_name_fr, district_name_fr, year, count(*) AS n,
               CASE WHEN avg(median_price) <> 0 THEN stddev_samp(median_price) / avg(median_price) END AS cv
        FROM int_transaction WHERE {_RELIABLE} GROUP BY ALL)
  WHERE n >= 2 AND cv IS NOT NULL
  GROUP BY ALL
)"""
INTRA_YEAR_VARIATION_SQL = f"{_ENRICHED}, {_INTRA_YEAR_VARIATION_CTE} SELECT * FROM intra_year_variation"

_LARGEST_DISTRICT_GAP_CTE = f"""largest_district_gap AS (
  SELECT district, municipality_name_fr, {_sql_round('muni_median', 0)} AS muni_median,
         {_sql_round('district_median', 0)} AS district_median, {_sql_round('diff_abs', 0)} AS diff_abs
  FROM (SELECT *, max(diff_abs) OVER (PARTITION BY district) AS top
        FROM (SELECT m.district, m.municipality_name_fr, m.muni_median, d.district_median,
                     abs(m.muni_median - d.district_median) AS diff_abs
              FROM (SELECT district_name_fr AS district, municipality_name_fr, avg(median_price) AS muni_median
                    FROM int_transaction WHERE {_RELIABLE} AND district_name_fr IS NOT NULL GROUP BY ALL) m
              JOIN (SELECT district_name_fr AS district, avg(median_price) AS district_median
                    FROM int_transaction WHERE {_RELIABLE} AND district_name_fr IS NOT NULL GROUP BY ALL) d
              USING (district)))
  WHERE diff_abs = top
)"""
LARGEST_DISTRICT_GAP_SQL = f"{_ENRICHED}, {_LARGEST_DISTRICT_GAP_CTE} SELECT * FROM largest_district_gap"

WIDEST_IQR_SQL = f"""{_ENRICHED}
SELECT municipality_name_fr, district_name_fr, {_sql_round('avg(price_q3 - price_q1)', 0)} AS avg_iqr
FROM int_transaction WHERE {_RELIABLE} GROUP BY ALL
ORDER BY avg_iqr DESC NULLS FIRST, municipality_name_fr ASC NULLS LAST, district_name_fr ASC NULLS LAST
LIMIT 10"""

_SALES_SHARE_CTE = f"""sales_share AS (
  SELECT district, municipality_name_fr, muni_sales, district_total_sales,
         {_sql_round('CASE WHEN district_total_sales <> 0 THEN 100.0 * muni_sales / district_total_sales END', 2)}
           AS sales_pct, rank
  FROM (SELECT *, sum(muni_sales) OVER (PARTITION BY district) AS district_total_sales,
               row_number() OVER (PARTITION BY district ORDER BY muni_sales DESC NULLS FIRST,
                                  municipality_name_fr ASC NULLS LAST) AS rank
        FROM (SELECT district_name_fr AS district, municipality_name_fr, sum(n_transactions) AS muni_sales
              FROM int_transaction
              WHERE property_type = '{HOUSES}' AND district_name_fr IS NOT NULL GROUP BY ALL))
  WHERE rank <= 3
)"""
SALES_SHARE_SQL = f"{_ENRICHED}, {_SALES_SHARE_CTE} SELECT * FROM sales_share"

TOP_PRICE_OVERALL_SQL = f"""{_ENRICHED}
SELECT district_name_fr, municipality_name_fr, {_sql_round('avg(median_price)', 0)} AS avg_median_price
FROM int_transaction WHERE {_RELIABLE} GROUP BY ALL
ORDER BY avg_median_price DESC NULLS FIRST, municipality_name_fr ASC NULLS LAST, district_name_fr ASC NULLS LAST
LIMIT 10"""

YEARLY_TREND_SQL = f"""WITH {STAGED_SALES_STRICT_CTE}
SELECT year, coalesce(sum(n_transactions), 0) AS total_transactions, avg(median_price) AS avg_median_price
FROM stg_transaction_strict WHERE property_type = '{HOUSES}' GROUP BY year"""

MISSING_DATA_MATRIX_SQL = f"""{_ENRICHED}, {_MISSING_DATA_PCT_CTE}
SELECT district,
       {', '.join(f"max(missing_percentage) FILTER (WHERE property_type = '{t}') AS {t}" for t in sorted(schemas.PROPERTY_TYPES))}
FROM missing_data_pct GROUP BY district"""

DISTRICT_PRICE_ORDER_SQL = f"""{_ENRICHED}, {_TOP_PRICE_PER_DISTRICT_CTE}
SELECT district, top_price_sum, row_number() OVER (ORDER BY top_price_sum DESC, district ASC) AS position
FROM (SELECT district, coalesce(sum(avg_median_price), 0.0) AS top_price_sum
      FROM top_price_per_district WHERE district IS NOT NULL GROUP BY district)"""

VARIATION_LEADERS_SQL = f"""{_ENRICHED}, {_INTRA_YEAR_VARIATION_CTE}
SELECT *, municipality_name_fr || ' (' || district_name_fr || ')' AS label
FROM intra_year_variation
ORDER BY avg_cv_pct DESC NULLS FIRST, municipality_name_fr ASC NULLS LAST, district_name_fr ASC NULLS LAST
LIMIT 20"""

DISTRICT_GAP_EXTREMES_SQL = f"""{_ENRICHED}, {_LARGEST_DISTRICT_GAP_CTE}
SELECT * FROM (
  SELECT *, municipality_name_fr || ' (' || district || ')' AS label, 'largest' AS side
  FROM largest_district_gap
  ORDER BY diff_abs DESC NULLS FIRST, district ASC NULLS LAST, municipality_name_fr ASC NULLS LAST LIMIT 15)
UNION ALL
SELECT * FROM (
  SELECT *, municipality_name_fr || ' (' || district || ')' AS label, 'smallest' AS side
  FROM largest_district_gap
  ORDER BY diff_abs ASC NULLS LAST, district DESC NULLS FIRST, municipality_name_fr DESC NULLS FIRST LIMIT 20)"""

DISTRICT_CONCENTRATION_SQL = f"""{_ENRICHED}, {_SALES_SHARE_CTE}
SELECT district, sales_pct, row_number() OVER (ORDER BY sales_pct DESC NULLS LAST, district ASC) AS position
FROM sales_share WHERE rank = 1"""

MAP_METRICS_SQL = f"""{_ENRICHED}
SELECT municipality_name_fr, municipality_code, district_name_fr AS district,
       avg(median_price) AS avg_median_price, sum(n_transactions) AS n_transactions, property_type
FROM int_transaction WHERE n_transactions >= {MIN_SALES}
GROUP BY municipality_name_fr, municipality_code, district_name_fr, property_type"""

MISSING_PCT_BOX_STATS_SQL = f"""{_ENRICHED}, {_MISSING_DATA_PCT_CTE},
box AS (
  SELECT property_type, quantile_cont(missing_percentage, 0.25) AS q1,
         quantile_cont(missing_percentage, 0.5) AS median, quantile_cont(missing_percentage, 0.75) AS q3
  FROM missing_data_pct WHERE missing_percentage IS NOT NULL GROUP BY property_type
)
SELECT b.property_type, q1, median, q3,
       min(v.missing_percentage) FILTER (WHERE v.missing_percentage >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v.missing_percentage) FILTER (WHERE v.missing_percentage <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v.missing_percentage < q1 - 1.5 * (q3 - q1)
                           OR v.missing_percentage > q3 + 1.5 * (q3 - q1)) AS n_outliers,
       count(*) AS n_values
FROM box b JOIN missing_data_pct v ON v.property_type = b.property_type AND v.missing_percentage IS NOT NULL
GROUP BY ALL"""
