"""Stored queries: one Spark SQL file per numbered report, over the enriched facts ``int_transaction``."""

from __future__ import annotations

from pathlib import Path

# The reports of the whole analysis, in their order.
REPORTS = ("missing_data_pct", "top_price_per_district", "intra_year_variation", "largest_district_gap", "widest_iqr", "sales_share")


def stored_query(name: str) -> str:
    """The text of the stored query ``name``."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
