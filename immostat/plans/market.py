"""The course of the market: a price index that missing prices don't move, and the phases of its trend."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immostat.plans.areas import AREA_TOTALS_CTES

PHASES = 4
MIN_PHASE_ROWS = 3
# Divisions whose squared residuals differ by no more than this are equally good.
EQUAL_RESIDUALS = 1e-6
# Values in one array while phases are sought, which bounds a task's memory.
ARRAY_VALUES = 1 << 18


def price_index(facts: DataFrame, paths: DataFrame) -> DataFrame:
    """Yearly price index of every area and property type, and of the whole market (area NULL).

    A year is compared with the area's latest earlier year that has a price, over the
    municipalities priced in both and weighted by their earlier sales. Such a municipality
    can't have a price in between, or the area would have one too. So its earlier year is
    its own latest one, and one window over municipalities finds all pairs before they are
    dealt to areas, where each area adds them up.
    """
    point = ["refnis", "property_type"]
    prices = facts.where("year IS NOT NULL").groupBy(*point, "year").agg(F.avg("median_price").alias("price"), F.sum("n_transactions").alias("sales")).where("price > 0")
    earlier = F.lag(F.struct("year", "price", "sales")).over(Window.partitionBy(*point).orderBy("year"))
    areas = paths.select("refnis", F.array_distinct(F.array_prepend("path", F.col("refnis"))).alias("areas"))
    none = F.array().cast("array<bigint>")
    dealt = prices.repartition("refnis").withColumn("earlier", earlier).join(areas, "refnis", "left").withColumn(
        "area_code", F.explode(F.array_append(F.coalesce("areas", none), F.lit(None).cast("bigint")))
    )
    sold = F.col("earlier.sales") > 0
    area = Window.partitionBy("area_code", "property_type")
    pairs = dealt.groupBy("area_code", "property_type", "year", F.col("earlier.year").alias("since")).agg(
        F.count_if(sold).alias("n"), F.sum(F.when(sold, F.col("price") * F.col("earlier.sales"))).alias("now"),
        F.sum(F.when(sold, F.col("earlier.price") * F.col("earlier.sales"))).alias("then"),
    )
    # Rows of one year follow each other, so the latest year before them is the last of all smaller ones.
    before = F.max("year").over(area.orderBy("year").rangeBetween(Window.unboundedPreceding, -1))
    matched = F.col("since") == F.col("before")
    years = pairs.withColumn("before", before).groupBy("area_code", "property_type", "year").agg(
        F.max("before").alias("before"), F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).alias("n_matched"),
        F.try_divide(F.sum(F.when(matched, F.col("now"))), F.sum(F.when(matched, F.col("then")))).alias("change"),
    )
    so_far = area.orderBy("year")
    broken = F.max(F.col("before").isNotNull() & (F.col("n_matched") == 0)).over(so_far)
    index = F.when(~broken, F.lit(100.0) * F.coalesce(F.product("change").over(so_far), F.lit(1.0)))
    return years.select("area_code", "property_type", "year", "n_matched", index.alias("price_index"))


def market_phases(index: DataFrame) -> DataFrame:
    """Divide each area's and type's index into phases whose straight lines fit it best.

    There are ``PHASES`` phases of at least ``MIN_PHASE_ROWS`` years, or as many as fit. A series has
    one value a year, so it travels as one short row, and many series of one length are divided at once.
    """

    def divided(years: np.ndarray, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each phase of each series starts, with its length last, and the slopes."""
        n_series, n = years.shape
        n_phases, every = min(PHASES, n // MIN_PHASE_ROWS), np.arange(n_series)
        x, y = years - years.mean(axis=1, keepdims=True), prices - prices.mean(axis=1, keepdims=True)
        size = np.arange(n + 1) - np.arange(n + 1)[:, None]
        long_enough = size >= MIN_PHASE_ROWS
        size = np.where(long_enough, size, 1)
        # Differences of running sums give the line over the rows from any start up to any end.
        sums = np.zeros((5, n_series, n + 1))
        np.cumsum([x, y, x * x, x * y, y * y], axis=2, out=sums[:, :, 1:])
        sx, sy, sxx, sxy, syy = sums[:, :, None, :] - sums[:, :, :, None]
        sxx, sxy, syy = np.where(long_enough, sxx - sx * sx / size, 1.0), sxy - sx * sy / size, syy - sy * sy / size
        residuals = np.where(long_enough, np.maximum(0.0, syy - sxy * sxy / sxx), np.inf)
        # The least residuals of all rows from a start on, in 1, 2, ... phases.
        rest = [None, residuals[:, :, n]]
        for _ in range(1, n_phases):
            rest.append((residuals + rest[-1][:, None, :]).min(axis=2))
        starts, spent = np.zeros((n_series, n_phases + 1), np.int64), np.zeros(n_series)
        starts[:, -1] = n
        for k in range(1, n_phases):
            after, own = n_phases - k, residuals[every, starts[:, k - 1]]
            fits = (np.arange(n + 1) >= starts[:, k - 1 : k] + MIN_PHASE_ROWS) & (np.arange(n + 1) <= n - after * MIN_PHASE_ROWS)
            worse = spent[:, None] + own + rest[after] > rest[n_phases][:, :1] + EQUAL_RESIDUALS
            starts[:, k] = np.argmax(fits & ~worse, axis=1)
            spent += own[every, starts[:, k]]
        return starts, (sxy / sxx)[every[:, None], starts[:, :-1], starts[:, 1:]]

    def phase_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column("years").offsets.to_numpy()
            first, lengths = ends[:-1] - ends[0], np.diff(ends)
            years, prices = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("years", "prices"))
            for n in np.unique(lengths[lengths >= MIN_PHASE_ROWS]):
                alike = np.flatnonzero(lengths == n)
                for rows in np.array_split(alike, -(-len(alike) * (n + 1) ** 2 // ARRAY_VALUES)):
                    at = first[rows][:, None] + np.arange(n)
                    starts, slopes = divided(years[at].astype(float), prices[at])
                    n_phases = slopes.shape[1]
                    of = pa.array(np.repeat(rows, n_phases))
                    bounds = [np.take_along_axis(years[at], where, axis=1).ravel() for where in (starts[:, :-1], starts[:, 1:] - 1)]
                    numbers = np.tile(np.arange(1, n_phases + 1), len(rows))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(of), batch.column(1).take(of), pa.array(numbers), *map(pa.array, bounds), pa.array(slopes.ravel())],
                        ["area_code", "property_type", "phase", "first_year", "last_year", "yearly_slope"],
                    )

    points = F.array_sort(F.collect_list(F.struct("year", "price_index"))).alias("points")
    series = index.where("price_index IS NOT NULL").groupBy("area_code", "property_type").agg(points)
    columns = "area_code long, property_type string, phase long, first_year long, last_year long, yearly_slope double"
    return series.select("area_code", "property_type", F.col("points.year").alias("years"), F.col("points.price_index").alias("prices")).mapInArrow(phase_batches, columns)


# Reference SQL (DuckDB dialect) over the raw tables; tests compare the Spark plan with it.
PRICE_INDEX_SQL = f"""{AREA_TOTALS_CTES},
points AS (
  SELECT refnis, property_type, year, avg(median_price) AS price, sum(n_transactions) AS sales
  FROM latest WHERE year IS NOT NULL GROUP BY ALL HAVING avg(median_price) > 0
),
members AS (
  SELECT a.area AS area_code, p.* FROM points p JOIN above a USING (refnis) UNION ALL SELECT NULL, * FROM points
),
years AS (
  SELECT *, lag(year) OVER w AS before, row_number() OVER w AS place FROM (SELECT DISTINCT area_code, property_type, year FROM members)
  WINDOW w AS (PARTITION BY area_code, property_type ORDER BY year)
),
changes AS (
  SELECT y.area_code, y.property_type, y.year, y.place, count(e.refnis) AS n_matched, sum(m.price * e.sales) / sum(e.price * e.sales) AS change
  FROM years y JOIN members m ON m.area_code IS NOT DISTINCT FROM y.area_code AND m.property_type = y.property_type AND m.year = y.year
  LEFT JOIN points e ON e.refnis = m.refnis AND e.property_type = m.property_type AND e.year = y.before AND e.sales > 0 AND m.refnis IS NOT NULL
  GROUP BY ALL
),
chained AS (
  SELECT area_code, property_type, year, place, n_matched, 100.0::DOUBLE AS price_index FROM changes WHERE place = 1
  UNION ALL
  SELECT c.area_code, c.property_type, c.year, c.place, c.n_matched, i.price_index * c.change
  FROM chained i JOIN changes c ON c.area_code IS NOT DISTINCT FROM i.area_code AND c.property_type = i.property_type AND c.place = i.place + 1
)
SELECT area_code, property_type, year, n_matched, price_index FROM chained"""
