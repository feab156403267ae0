"""Aggregations and data profiles.

All aggregates here are algebraic (count, sum, mean, variance, min, max), so
Spark combines them map-side before the shuffle; a key holding a large share
of the rows costs one partial row per input partition, not one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_reliable(df: DataFrame, min_n: int = 50, property_type: str | None = "house_all",
                    count_col: str = "n_transactions", type_col: str = "property_type") -> DataFrame:
    """Rows with at least ``min_n`` sales (a NULL count fails), optionally of one property type."""
    cond = F.col(count_col) >= F.lit(min_n)
    if property_type is not None:
        cond = cond & (F.col(type_col) == F.lit(property_type))
    return df.where(cond)


def coefficient_of_variation(count: str, mean: str, deviation: str) -> Column:
    """Sample standard deviation over the mean, from parts that were each reduced to count, mean and squared deviations.

    NULL with fewer than two values or a zero mean.
    """
    n = F.sum(count)
    overall = F.try_divide(F.sum(F.col(count) * F.col(mean)), n.cast("double"))
    squares = F.sum(F.col(deviation) + F.col(count) * F.col(mean) * F.col(mean)) - n * overall * overall
    return F.when(n > 1, F.try_divide(F.sqrt(F.try_divide(F.greatest(squares, F.lit(0.0)), (n - 1).cast("double"))), overall))


def column_completeness(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Non-NULL count and fraction for every column, in one aggregation pass.

    Returns ``column_name, total_rows, non_null, fraction``, one row per column.
    """
    columns = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(columns)],
    )
    pairs = ", ".join(f"'{c}', _nn{i}" for i, c in enumerate(columns))
    long = counts.selectExpr("_total", f"stack({len(columns)}, {pairs}) as (column_name, non_null)")
    return long.select(
        "column_name",
        F.col("_total").cast("bigint").alias("total_rows"),
        F.col("non_null").cast("bigint").alias("non_null"),
        F.try_divide(F.col("non_null").cast("double"), F.col("_total").cast("double")).alias("fraction"),
    )


def nullity_patterns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Row counts per combination of NULL flags; one ``{col}_null`` boolean per column."""
    return df.groupBy(*[F.col(c).isNull().alias(f"{c}_null") for c in columns]).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-NULL value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot figures of ``value`` per ``group``, over non-NULL values.

    Quartiles interpolate linearly between order statistics; whiskers are the
    most extreme values within 1.5 IQR of the box; outliers lie beyond them.
    Equal values are counted first, so a group's window holds each value once,
    however many rows share it.
    """
    v = F.col(value)
    in_group = Window.partitionBy(group)
    quart = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_n")).over(in_group)
    counted = df.where(v.isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    boxed = counted.select(group, value, "_n", quart.alias("_q")).select(
        group,
        value,
        "_n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    return boxed.groupBy(group, "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.sum(F.when((v < lo) | (v > hi), F.col("_n")).otherwise(0)).alias("n_outliers"),
        F.sum("_n").alias("n_values"),
    )


def present_categories(df: DataFrame, column: str, preferred: list[str]) -> list[str]:
    """The values of ``column`` that are in ``preferred``, in its order: what a menu or a chart axis lists."""
    present = {r[0] for r in df.where(F.col(column).isin(preferred)).select(column).distinct().collect()}
    return [value for value in preferred if value in present]
