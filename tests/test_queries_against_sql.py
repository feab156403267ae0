"""Every query with reference SQL returns the same rows as that SQL.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys), so the NULL and duplicate rules are exercised.
"""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, duck
from immostat import jobs
from immostat.operators import hierarchy
from immostat.plans import areas, deliveries, profiles, reports, staging

_ENRICHED = f"WITH {staging.STAGED_SALES_CTE}, {staging.STAGED_CODES_CTE}, {hierarchy.FLAT_HIERARCHY_CTE}"

CASES = {
    "stg_transaction": (jobs.stg_transaction, staging.STG_TRANSACTION_SQL),
    "stg_transaction_strict": (jobs.stg_transaction_strict, staging.STG_TRANSACTION_STRICT_SQL),
    "stg_refnis": (jobs.stg_refnis, staging.STG_REFNIS_SQL),
    "flatten_hierarchy": (jobs.flatten_hierarchy, f"{_ENRICHED} SELECT * FROM flat_hierarchy"),
    "int_transaction": (
        jobs.int_transaction,
        f"{_ENRICHED}, {hierarchy.ENRICHED_FACTS_CTE} SELECT * FROM int_transaction",
    ),
    "missing_data_pct": (jobs.missing_data_pct, reports.MISSING_DATA_PCT_SQL),
    "top_price_per_district": (jobs.top_price_per_district, reports.TOP_PRICE_PER_DISTRICT_SQL),
    "intra_year_variation": (jobs.intra_year_variation, reports.INTRA_YEAR_VARIATION_SQL),
    "largest_district_gap": (jobs.largest_district_gap, reports.LARGEST_DISTRICT_GAP_SQL),
    "widest_iqr": (jobs.widest_iqr, reports.WIDEST_IQR_SQL),
    "sales_share": (jobs.sales_share, reports.SALES_SHARE_SQL),
    "top_price_overall": (jobs.top_price_overall, reports.TOP_PRICE_OVERALL_SQL),
    "yearly_trend": (jobs.yearly_trend, reports.YEARLY_TREND_SQL),
    "missing_data_matrix": (jobs.missing_data_matrix, reports.MISSING_DATA_MATRIX_SQL),
    "district_price_order": (jobs.district_price_order, reports.DISTRICT_PRICE_ORDER_SQL),
    "variation_leaders": (jobs.variation_leaders, reports.VARIATION_LEADERS_SQL),
    "district_gap_extremes": (jobs.district_gap_extremes, reports.DISTRICT_GAP_EXTREMES_SQL),
    "district_concentration": (jobs.district_concentration, reports.DISTRICT_CONCENTRATION_SQL),
    "missing_pct_box_stats": (jobs.missing_pct_box_stats, reports.MISSING_PCT_BOX_STATS_SQL),
    "map_metrics": (jobs.map_metrics, reports.MAP_METRICS_SQL),
    "column_completeness": (jobs.column_completeness, profiles.COLUMN_COMPLETENESS_SQL),
    "nullity_patterns": (jobs.nullity_patterns, profiles.NULLITY_PATTERNS_SQL),
    "code_list_completeness": (jobs.code_list_completeness, profiles.CODE_LIST_COMPLETENESS_SQL),
    "level_value_counts": (jobs.level_value_counts, profiles.LEVEL_VALUE_COUNTS_SQL),
    "unmatched_fact_codes": (jobs.unmatched_fact_codes, profiles.UNMATCHED_FACT_CODES_SQL),
    "duplicate_area_codes": (jobs.duplicate_area_codes, profiles.DUPLICATE_AREA_CODES_SQL),
    "area_totals": (jobs.area_totals, areas.AREA_TOTALS_SQL),
    "price_evolution": (jobs.price_evolution, areas.PRICE_EVOLUTION_SQL),
    "check_deliveries": (jobs.check_deliveries, deliveries.CHECK_DELIVERIES_SQL),
    "revision_impact": (jobs.revision_impact, deliveries.REVISION_IMPACT_SQL),
    "quarter_coverage": (jobs.quarter_coverage, profiles.QUARTER_COVERAGE_SQL),
    "area_level_gaps": (jobs.area_level_gaps, profiles.AREA_LEVEL_GAPS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, dataset, name):
    job, sql = CASES[name]
    base = f"{data_root}/{dataset}"
    df = job(spark, base)
    expected = duck(base).sql(sql)
    assert df.columns == list(expected.columns)
    assert_same_rows([tuple(r) for r in df.collect()], expected.fetchall())
