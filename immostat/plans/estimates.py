"""Estimates for median prices that are not published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from immostat.sources.catalog import kept

ROUNDS = 2
PLACE = ("refnis", "municipality", "property_type")


def _with_mean(rows: DataFrame, means: DataFrame, key: str, mean: str) -> DataFrame:
    """Look up ``mean`` by a struct ``key`` whose fields may be NULL."""
    other = means.select(F.col(key).alias("_key"), mean)
    other = F.broadcast(other) if fits_broadcast(other, DEFAULT_BROADCAST_ROWS) else other
    return rows.join(other, rows[key].eqNullSafe(other["_key"]), "left").drop("_key")


def fill_missing_prices(facts: DataFrame) -> DataFrame:
    """Add ``filled_price``: the median price, or an estimate where there is none.

    Prices are taken as a market level per quarter and property type, times a factor for the
    municipality. Both are means of logarithms that are fitted in turns, so that a quarter in
    which only dear places publish doesn't count as a dear one. Without a level for the quarter
    that of the year counts, then that of the type; a place without prices takes the factor of
    its code's other rows, or none. The estimate is NULL only for types without a price above 0.

    A place's factor is found beside its rows. So they move by place at most once, and not
    at all where ``facts`` already has each place in one partition.
    """
    period = F.struct("property_type", "year", F.trim("quarter").alias("quarter"))
    priced = kept(facts.where("median_price > 0").select(F.struct(*PLACE).alias("_place"), period.alias("_period"), F.ln("median_price").alias("_log")), "log-prices")

    def mean(value: Column, key: str, name: str, given: DataFrame) -> DataFrame:
        return given.groupBy(key).agg(F.avg(value).alias(name), F.count(F.lit(1)).alias("_n"))

    level = kept(mean(F.col("_log"), "_period", "_level", priced), "price-levels")
    for k in range(ROUNDS):
        factor = kept(mean(F.col("_log") - F.col("_level"), "_place", "_factor", _with_mean(priced, level, "_period", "_level")), "price-factors")
        if k + 1 < ROUNDS:
            level = kept(mean(F.col("_log") - F.col("_factor"), "_period", "_level", _with_mean(priced, factor, "_place", "_factor")), "price-levels")

    def wider(table: DataFrame, field: str, key: Column, name: str) -> DataFrame:
        return table.groupBy(key.alias(f"{name}_key")).agg((F.sum(F.col(field) * F.col("_n")) / F.sum("_n")).alias(name))

    rows = facts.withColumns({"_period": period, "_by_year_key": F.struct("property_type", "year"), "_by_type_key": F.struct("property_type")})
    rows = _with_mean(rows, level, "_period", "_level")
    for key, name in ((F.struct("_period.property_type", "_period.year"), "_by_year"), (F.struct("_period.property_type"), "_by_type")):
        rows = _with_mean(rows, wider(level, "_level", key, name), f"{name}_key", name)
    rows = rows.select(*facts.columns, F.coalesce("_level", "_by_year", "_by_type").alias("_market"))
    own = F.when(F.col("median_price") > 0, F.ln("median_price") - F.col("_market"))
    rows = rows.withColumn("_factor", F.avg(own).over(Window.partitionBy(*PLACE)))
    # Only rows of places without any price look for their code's other ones.
    unknown = rows.where("_factor IS NULL").withColumn("_by_code_key", F.struct("refnis"))
    unknown = _with_mean(unknown, wider(factor, "_factor", F.struct("_place.refnis"), "_by_code"), "_by_code_key", "_by_code").withColumn("_factor", F.coalesce("_by_code", F.lit(0.0)))
    estimate = F.exp(F.col("_market") + F.col("_factor"))
    filled = [*facts.columns, F.coalesce("median_price", estimate).alias("filled_price")]
    return rows.where("_factor IS NOT NULL").select(*filled).union(unknown.select(*filled))
