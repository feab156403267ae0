"""Stored tables, the incremental stream, sampling and preview."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from comparison import assert_same_rows, duck
from immostat import jobs
from immostat.operators import hierarchy, joins
from immostat.plans import reports, staging
from immostat.operators.stats import present_categories
from immostat.sources import tables
from immostat.sources.catalog import location_of, replace_table
from immostat.streaming.incremental import append_new_rows, append_rows, start_incremental_staging


def test_quarterly_refresh_writes_six_tables_and_reruns_the_same(spark, data_root):
    base = f"{data_root}/sf0.001"
    con = duck(base)
    expected_counts = {
        "stg_transaction": con.sql(staging.STG_TRANSACTION_SQL).shape[0],
        "stg_refnis": con.sql(staging.STG_REFNIS_SQL).shape[0],
        "marts_missing_pct": con.sql(reports.MISSING_DATA_PCT_SQL).shape[0],
        "marts_house_avg": con.sql(reports.TOP_PRICE_PER_DISTRICT_SQL).shape[0],
    }
    first = {r["table_name"]: r["row_count"] for r in jobs.quarterly_refresh(spark, base).collect()}
    assert len(first) == 6
    for name, n in expected_counts.items():
        assert first[name] == n
        assert spark.table(name).count() == n
    assert first["marts_house_var"] == min(10, con.sql(reports.INTRA_YEAR_VARIATION_SQL).shape[0])
    assert_same_rows([tuple(r) for r in spark.table("marts_house_avg").collect()],
                     con.sql(reports.TOP_PRICE_PER_DISTRICT_SQL).fetchall())
    again = {r["table_name"]: r["row_count"] for r in jobs.quarterly_refresh(spark, base).collect()}
    assert again == first
    assert_same_rows([tuple(r) for r in spark.table("stg_transaction").collect()],
                     con.sql(staging.STG_TRANSACTION_SQL).fetchall())


def test_names_join_sheet_rows_before_they_are_spread(spark, data_root):
    """A sheet row moves once to its names, not once for each of its facts."""
    plan = jobs.enriched_facts(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate stack(") < plan.index("Join ")


def test_sql_query_reads_views_without_shadowing_tables(spark, data_root):
    base = f"{data_root}/sf0.001"
    jobs.run_etl(spark, base)
    spark.range(3).createOrReplaceTempView("map_rows")
    spark.range(3).createOrReplaceTempView("boundary_centroids")
    rows = jobs.sql_query(spark, base, "SELECT count(*) AS n FROM int_transaction").collect()
    expected = duck(base).sql(
        f"WITH {staging.STAGED_SALES_CTE}, {staging.STAGED_CODES_CTE}, {hierarchy.FLAT_HIERARCHY_CTE}, "
        f"{hierarchy.ENRICHED_FACTS_CTE} SELECT count(*) FROM int_transaction"
    ).fetchall()[0][0]
    assert rows[0]["n"] == expected
    assert {t.name for t in spark.catalog.listTables() if t.isTemporary} == {"map_rows", "boundary_centroids"}
    assert spark.table("boundary_centroids").count() == 3
    spark.catalog.dropTempView("map_rows")
    spark.catalog.dropTempView("boundary_centroids")
    with open(path := f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/count.sql", "w") as stored:
        stored.write("SELECT count(*) AS n\nFROM int_transaction")
    assert jobs.sql_query(spark, base, path).first()["n"] == expected


def test_sql_query_answers_from_its_own_source(spark, data_root):
    """A table stored from one folder doesn't answer for another."""
    for stored, asked in (("sf0.001", "odd"), ("odd", "sf0.001")):
        jobs.stg_refnis(spark, f"{data_root}/{stored}")
        for base in (f"{data_root}/{asked}", f"{data_root}/{stored}"):
            expected = duck(base).sql("SELECT count(*) FROM area_codes").fetchall()[0][0]
            assert jobs.sql_query(spark, base, "SELECT count(*) AS n FROM stg_refnis").first()["n"] == expected


def test_replaced_table_takes_new_columns_and_partitions(spark):
    replace_table(spark.createDataFrame([(1, 2)], "a int, b int"), "replaced")
    replace_table(spark.createDataFrame([(3, "x"), (4, "y")], "c int, b string"), "replaced")
    assert sorted(tuple(r) for r in spark.table("replaced").collect()) == [(3, "x"), (4, "y")]
    for rows in ([(1, "x"), (2, "y")], [(5, "z")]):
        replace_table(spark.createDataFrame(rows, "c int, b string"), "replaced", partition_by=["b"])
        assert sorted((r.c, r.b) for r in spark.table("replaced").collect()) == rows


def test_base_table_jobs_store_what_they_return(spark, data_root):
    for name in ("stg_transaction", "stg_refnis", "int_transaction"):
        returned = getattr(jobs, name)(spark, f"{data_root}/odd")
        assert returned.count() == spark.table(name).count() > 0


def test_house_reports_read_only_their_cells(spark, data_root):
    plan = jobs.top_price_per_district(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    sheet = next(line for line in plan.splitlines() if "c00#" in line and "Project" in line)
    assert "c06#" in plan and "c10#" not in sheet and "c07#" not in sheet


def test_reports_read_the_sheet_once_beside_a_large_code_list(spark, data_root, monkeypatch):
    base = f"{data_root}/sf0.001"
    expected = [tuple(r) for r in jobs.top_price_per_district(spark, base).collect()]
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)  # no code list is small enough to broadcast
    report = jobs.top_price_per_district(spark, base)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "sheet_row_id#" in line for line in plan.splitlines()) == 1 and "strategy=broadcast" not in plan
    assert_same_rows([tuple(r) for r in report.collect()], expected)


def test_present_categories_keep_the_preferred_order(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("other",), ("b",)], "kind string")
    assert present_categories(df, "kind", ["c", "b", "a"]) == ["b", "a"]


def _run(spark, files: str, name: str) -> int:
    """Run the stream once; returns how many sheet rows it took, each of which it reads for its id and for staging."""
    query = start_incremental_staging(spark, files, files, name, files_per_batch=1)
    query.awaitTermination()
    spark.catalog.refreshTable(name)
    return sum(p["numInputRows"] for p in query.recentProgress) // 2


def test_incremental_staging_reads_new_and_changed_files_only(spark, data_root):
    base = f"{data_root}/odd"
    table = pq.read_table(tables.table_path(base, "sales_sheet"))
    files = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/incoming"
    os.makedirs(files)
    # Rows of one workbook arrive in several files.
    n = table.num_rows
    cuts = [0, n // 5, n // 2, n]
    expected = duck(base).sql(staging.STG_TRANSACTION_SQL).fetchall()
    for i in range(2):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), f"{files}/part-{i}.parquet")
    assert _run(spark, files, "staged_growing") == cuts[2]
    pq.write_table(table.slice(cuts[2]), f"{files}/part-2.parquet")
    assert _run(spark, files, "staged_growing") == n - cuts[2]
    assert _run(spark, files, "staged_growing") == 0
    assert_same_rows([tuple(r) for r in spark.table("staged_growing").collect()], expected)

    # The last of two files grows.
    grown = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/incoming"
    os.makedirs(grown)
    for end in (cuts[2], n, n):
        pq.write_table(table.slice(0, cuts[1]), f"{grown}/part-0.parquet")
        pq.write_table(table.slice(cuts[1], end - cuts[1]), f"{grown}/part-1.parquet")
        rows = append_new_rows(spark, grown, grown, "staged_grown").collect()
        time.sleep(0.01)
    assert_same_rows([tuple(r) for r in rows], expected)


def test_incremental_staging_continues_a_stored_table(spark, data_root):
    """After a full refresh the stream adds nothing, and what stands in a batch that is repeated stays single."""
    base = f"{data_root}/odd"
    expected = duck(base).sql(staging.STG_TRANSACTION_SQL).fetchall()
    jobs.stg_transaction(spark, f"{data_root}/sf0.001")
    for job in (jobs.incremental_stage_sales, jobs.stg_transaction, jobs.incremental_stage_sales, jobs.incremental_stage_sales):
        assert_same_rows([tuple(r) for r in job(spark, base).collect()], expected)
    location = location_of(spark, "stg_transaction")
    append_rows(tables.sales_sheet(spark, base).where("sheet_row_id % 2 = 0"), location)
    spark.catalog.refreshTable("stg_transaction")
    assert spark.table("stg_transaction").count() == len(expected)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_random_rows_draws_distinct_input_rows_repeatably(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    first = [tuple(r) for r in jobs.random_rows(spark, base).collect()]
    again = [tuple(r) for r in jobs.random_rows(spark, base).collect()]
    assert first == again
    facts = [tuple(r) for r in jobs.int_transaction(spark, base).collect()]
    assert len(first) == min(5, len(facts))
    pool = list(facts)
    for row in first:
        assert row in pool
        pool.remove(row)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_preview_rows_in_source_order(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    expected = duck(base).sql(
        "SELECT * FROM sales_sheet WHERE sheet_name = 'Par commune' "
        "ORDER BY source_file COLLATE \"binary\", row_index LIMIT 5"
    ).fetchall()
    got = [tuple(r) for r in jobs.preview_rows(spark, base).collect()]
    assert got == expected
