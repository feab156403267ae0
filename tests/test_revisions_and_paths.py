"""Latest-revision merge and ancestor paths against plain-Python versions."""

from __future__ import annotations

import datetime as dt

import pytest

from comparison import assert_same_rows, duck
from immostat import jobs, schemas
from immostat.operators import revisions
from immostat.operators.revisions import latest_revision, upsert_current_facts
from immostat.plans.staging import stage_sales
from immostat.sources import tables
from immostat.plans import staging

NEVER = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_latest_revision_keeps_rows_of_latest_file(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    con = duck(base)
    staged = con.sql(
        "WITH " + staging.STAGED_SALES_CTE.replace(" FROM _body", ", source_file FROM _body")
        + " SELECT * FROM stg_transaction"
    ).fetchall()
    delivered = {}
    for path, at in con.sql("SELECT file_path, modified_at FROM publications").fetchall():
        delivered[path] = max(at, delivered.get(path, at))
    best = {}
    for r in staged:
        key, f = r[:5], r[-1]
        rank = (delivered.get(f, NEVER), f)
        if key not in best or rank > best[key]:
            best[key] = rank
    expected = sorted({r for r in staged if best[r[:5]][1] == r[-1]}, key=repr)
    staged_df = stage_sales(tables.sales_sheet(spark, base), keep_source=True)
    merged = latest_revision(staged_df, tables.publications(spark, base), jobs.FACT_KEY)
    assert_same_rows([tuple(x) for x in merged.collect()], expected)


def test_upsert_replaces_restated_keys_and_is_repeatable(spark, data_root):
    base = f"{data_root}/odd"
    staged = stage_sales(tables.sales_sheet(spark, base), keep_source=True)
    deliveries = tables.publications(spark, base)
    files = sorted(r[0] for r in staged.select("source_file").distinct().collect())
    early = staged.where(staged["source_file"].isin(files[: len(files) // 2]))
    name = "current_facts_upsert_test"
    upsert_current_facts(early, deliveries, jobs.FACT_KEY, name=name)
    upsert_current_facts(staged, deliveries, jobs.FACT_KEY, name=name)
    expected = [tuple(r) for r in latest_revision(staged, deliveries, jobs.FACT_KEY).collect()]
    assert_same_rows([tuple(r) for r in spark.table(name).collect()], expected)
    upsert_current_facts(staged, deliveries, jobs.FACT_KEY, name=name)
    assert_same_rows([tuple(r) for r in spark.table(name).collect()], expected)


def test_latest_revision_ties_undelivered_files_and_repeats(spark):
    # Rows made up for the test: a key restated by a later file, a key whose
    # files share one delivery time, a key held only by undelivered files,
    # a NULL key part, and rows repeated within a file.
    facts = spark.createDataFrame(
        [
            (1, "a", 2020, "Q1", "x", 1, "f1.xlsx"),
            (1, "a", 2020, "Q1", "x", 2, "f2.xlsx"),
            (1, "a", 2020, "Q1", "x", 2, "f2.xlsx"),
            (1, "a", 2020, "Q1", "x", 3, "f2.xlsx"),
            (2, "b", 2020, "Q1", "x", 4, "f1.xlsx"),
            (2, "b", 2020, "Q1", "x", 5, "f3.xlsx"),
            (3, None, 2020, "Q2", "x", 6, "u1.xlsx"),
            (3, None, 2020, "Q2", "x", 7, "u2.xlsx"),
            (3, None, 2020, "Q2", "x", 8, "f1.xlsx"),
            (4, "d", 2021, "Q1", "x", 9, "u1.xlsx"),
            (4, "d", 2021, "Q1", "x", 10, "u2.xlsx"),
        ],
        "refnis bigint, municipality string, year bigint, quarter string, property_type string, "
        "n bigint, source_file string",
    )
    deliveries = spark.createDataFrame(
        [
            ("f1.xlsx", dt.datetime(2024, 1, 1)),
            ("f2.xlsx", dt.datetime(2024, 2, 1)),
            ("f3.xlsx", dt.datetime(2024, 1, 1)),
            ("f1.xlsx", dt.datetime(2023, 6, 1)),
        ],
        "file_path string, modified_at timestamp",
    )
    merged = latest_revision(facts, deliveries, jobs.FACT_KEY)
    expected = [
        (1, "a", 2020, "Q1", "x", 2, "f2.xlsx"),
        (1, "a", 2020, "Q1", "x", 3, "f2.xlsx"),
        (2, "b", 2020, "Q1", "x", 5, "f3.xlsx"),
        (3, None, 2020, "Q2", "x", 8, "f1.xlsx"),
        (4, "d", 2021, "Q1", "x", 10, "u2.xlsx"),
    ]
    assert_same_rows([tuple(r) for r in merged.collect()], expected)


def test_file_delivered_again_replaces_its_rows(spark):
    # Rows made up for the test: the file comes again under its name with one value changed.
    columns = "refnis bigint, municipality string, year bigint, quarter string, property_type string, n bigint, source_file string"
    deliveries = spark.createDataFrame([("f.xlsx", dt.datetime(2024, 1, 1))], "file_path string, modified_at timestamp")
    first = spark.createDataFrame([(1, "a", 2020, "Q1", "x", 1, "f.xlsx"), (2, "b", 2020, "Q1", "x", 2, "f.xlsx")], columns)
    again = spark.createDataFrame([(1, "a", 2020, "Q1", "x", 5, "f.xlsx")], columns)
    upsert_current_facts(first, deliveries, jobs.FACT_KEY, name="current_facts_again")
    merged = upsert_current_facts(again, deliveries, jobs.FACT_KEY, name="current_facts_again")
    assert [tuple(r) for r in merged.collect()] == [(1, "a", 2020, "Q1", "x", 5, "f.xlsx")]


def _paths(nodes):
    parent = {}
    for code, up in nodes:
        if up is not None:
            parent[code] = min(up, parent.get(code, up))
        else:
            parent.setdefault(code, None)
    out = []
    for code in parent:
        path, nxt, dangling = [], parent[code], False
        while nxt is not None:
            if nxt not in parent:
                dangling = True
                break
            if nxt in path:
                break
            path.append(nxt)
            nxt = parent[nxt]
        out.append((code, len(path), path[-1] if path else code, path, dangling))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_ancestor_paths_match_walk(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    nodes = duck(base).sql(f"WITH {staging.STAGED_CODES_CTE} SELECT refnis, sup_refnis FROM stg_refnis").fetchall()
    got = [tuple(x) for x in jobs.area_ancestor_paths(spark, base).collect()]
    assert_same_rows([(a, b, c, tuple(d), e) for a, b, c, d, e in got],
                     [(a, b, c, tuple(d), e) for a, b, c, d, e in _paths(nodes)])


def test_ancestor_paths_cycle_and_dangling(spark):
    from immostat.operators.paths import ancestor_paths

    # Made-up code list: a chain, a two-node cycle and a parent that is no node.
    nodes = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (10, 11), (11, 10), (20, 99), (20, 21), (21, None)],
        "refnis bigint, sup_refnis bigint",
    )
    got = {r["refnis"]: (r["depth"], r["root_refnis"], list(r["path"]), r["dangling"])
           for r in ancestor_paths(nodes).collect()}
    assert got[4] == (3, 1, [3, 2, 1], False)
    assert got[1] == (0, 1, [], False)
    # The node itself is not on its own path, so a two-node cycle lists both codes.
    assert got[10] == (2, 10, [11, 10], False)
    assert got[20] == (1, 21, [21], False)


def test_sheet_rows_are_merged_before_they_are_spread(spark):
    """Facts of one sheet row move as one row: in the plan, whose last step comes first, spreading is above the shuffle."""
    # Rows made up for the test: two files restate one quarter, and the later one repeats its houses with other apartments.
    cells = {f"c{k:02d}": None for k in range(24)} | {"c00": "1", "c01": "A", "c02": "2020", "c03": "Q1"}
    given = [("old.xlsx", "9", "1"), ("new.xlsx", "7", "2"), ("new.xlsx", "7", "3")]
    schema = "source_file string, sheet_name string, row_index long, " + ", ".join(f"{c} string" for c in cells)
    sheet = spark.createDataFrame([(f, "Par commune", 3, *(cells | {"c05": houses, "c20": flats}).values()) for f, houses, flats in given], schema)
    deliveries = spark.createDataFrame([("old.xlsx", dt.datetime(2024, 1, 1)), ("new.xlsx", dt.datetime(2024, 2, 1))], "file_path string, modified_at timestamp")
    rows = staging.sales_rows(sheet, kept=["source_file"])
    merged = latest_revision(rows, deliveries, jobs.ROW_KEY, spread=lambda r: staging.unpivot_blocks(r, ["source_file"]))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(refnis") == 1 and plan.index("Generate stack") < plan.index("Exchange hashpartitioning(refnis")
    found = sorted((r.property_type, r.n_transactions or 0, r.source_file) for r in merged.collect())
    assert found == [("apartment", 2, "new.xlsx"), ("apartment", 3, "new.xlsx"), ("house_all", 7, "new.xlsx"), ("house_closed", 0, "new.xlsx"), ("house_open", 0, "new.xlsx")]


def test_merge_is_dealt_by_number_of_rows(spark, tmp_path, monkeypatch):
    """More sheet rows mean more tasks, however small the rows are on disk; a repeated row counts once."""
    header = "sheet_row_id long, source_file string, sheet_name string, row_index long, " + ", ".join(f"{c} string" for c in schemas.SHEET_CELLS)
    cells = [[str(k % 30), "a", "2020", "Q1", *[str(k % 30)] * 20] for k in range(60)]
    sheet = [(k, "f", schemas.DATA_SHEET, schemas.HEADER_ROWS + k, *row) for k, row in enumerate(cells)]
    spark.createDataFrame(sheet, header).write.parquet(f"{tmp_path}/sales_sheet.parquet")
    spark.createDataFrame([("f", dt.datetime(2020, 1, 1))], "file_path string, modified_at timestamp").write.parquet(f"{tmp_path}/publications.parquet")
    monkeypatch.setattr(jobs, "MERGED_ROWS", 2)
    facts = jobs.latest_facts(spark, str(tmp_path))
    assert facts.rdd.getNumPartitions() == 30
    assert facts.count() == 30 * len(schemas.PROPERTY_TYPES)


def test_figures_are_compared_only_after_they_are_dealt_out(spark, tmp_path, monkeypatch):
    """No task sorts the facts it reads: in the plan, whose last step comes first, nothing but the delivery times is aggregated below the shuffle."""
    # Sheet rows made up for the test: file, municipality, quarter and sales. One without a name is restated, one comes twice, one has two values in a delivery.
    given = [
        ("old", None, "Q1", "5"), ("new", None, "Q1", "8"), ("old", "B", "Q1", "3"), ("old", "B", "Q1", "3"), ("new", "B", "Q1", "3"),
        ("old", "C", "Q1", "1"), ("old", "C", "Q1", "2"), ("new", "C", "Q1", "9"), ("unlisted", "D", "Q1", None), ("old", "D", "Q1", "4"), ("old", "E", None, "7"),
    ]
    empty = dict.fromkeys(schemas.SHEET_CELLS)
    rows = [
        (k, f, schemas.DATA_SHEET, schemas.HEADER_ROWS + k, *(empty | {"c00": "1", "c01": name, "c02": "2020", "c03": quarter, "c05": sales}).values())
        for k, (f, name, quarter, sales) in enumerate(given)
    ]
    header = "sheet_row_id long, source_file string, sheet_name string, row_index long, " + ", ".join(f"{c} string" for c in schemas.SHEET_CELLS)
    spark.createDataFrame(rows, header).write.parquet(f"{tmp_path}/sales_sheet.parquet")
    times = [("old", dt.datetime(2024, 1, 1)), ("new", dt.datetime(2024, 2, 1))]
    spark.createDataFrame(times, "file_path string, modified_at timestamp").write.parquet(f"{tmp_path}/publications.parquet")
    monkeypatch.setattr(jobs, "MERGED_ROWS", 1)
    impact = jobs.revision_impact(spark, str(tmp_path))
    found = {tuple(r)[2]: tuple(r)[3:] for r in impact.collect()}
    assert found == {"house_all": (4, 4, 1, 8, 11, 37.5), **{t: (4, 4, 0, 0, 0, None) for t in schemas.PROPERTY_TYPES[1:]}}
    plan = impact._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    above, dealing, below = plan.partition("Exchange hashpartitioning(refnis")
    assert dealing and "SortAggregate" in above and "SortAggregate" not in below
    assert f", {max(len(given), spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM" in below.splitlines()[0]


def test_current_facts_are_merged_by_as_many_tasks_as_their_rows_need(spark, tmp_path, monkeypatch):
    """More sheet rows mean more tasks, whatever the session's number of partitions; rows without a name and repeated ones are merged as before."""
    header = "sheet_row_id long, source_file string, sheet_name string, row_index long, " + ", ".join(f"{c} string" for c in schemas.SHEET_CELLS)
    cells = [[str(k % 30), None if k % 30 == 7 else "a", "2020", "Q1", *[str(k % 30)] * 20] for k in range(60)]
    sheet = [(k, "f", schemas.DATA_SHEET, schemas.HEADER_ROWS + k, *row) for k, row in enumerate(cells)]
    spark.createDataFrame(sheet, header).write.parquet(f"{tmp_path}/sales_sheet.parquet")
    spark.createDataFrame([("f", dt.datetime(2020, 1, 1))], "file_path string, modified_at timestamp").write.parquet(f"{tmp_path}/publications.parquet")
    monkeypatch.setattr(jobs, "MERGED_ROWS", 1)
    tasks, store = [], revisions.replace_table
    monkeypatch.setattr(revisions, "replace_table", lambda df, *where: tasks.append(df.rdd.getNumPartitions()) or store(df, *where))
    found = jobs.latest_revision_facts(spark, str(tmp_path)).collect()
    assert tasks == [max(60, spark.sparkContext.defaultParallelism)]
    assert len(found) == 30 * len(schemas.PROPERTY_TYPES)
    assert {(r.refnis, r.n_transactions) for r in found if r.municipality is None} == {(7, 7)}
