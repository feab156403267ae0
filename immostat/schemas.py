"""Column layouts of the input and output tables."""

from __future__ import annotations

# Worksheet holding the data rows and the number of header rows above them.
DATA_SHEET = "Par commune"
HEADER_ROWS = 3

# Property-type blocks of the sales worksheet: label and zero-based start column.
# Each block holds four cells: number of sales, median price, first quartile, third quartile.
PROPERTY_BLOCKS = (
    ("house_all", 5),
    ("house_closed", 10),
    ("house_open", 15),
    ("apartment", 20),
)
PROPERTY_TYPES = tuple(label for label, _ in PROPERTY_BLOCKS)
BLOCK_MEASURES = ("n_transactions", "median_price", "price_q1", "price_q3")

# Administrative levels of the code list, by level number.
LEVEL_LABELS = {1: "region", 2: "province", 3: "district", 4: "municipality"}

SHEET_CELLS = tuple(f"c{i:02d}" for i in range(24))

STG_TRANSACTION_COLUMNS = (
    "refnis",
    "municipality",
    "year",
    "quarter",
    "property_type",
    "n_transactions",
    "median_price",
    "price_q1",
    "price_q3",
)

STG_REFNIS_COLUMNS = (
    "refnis",
    "name_fr",
    "name_nl",
    "name_de",
    "sup_refnis",
    "lvl_refnis",
    "lvl_type",
)

LANGS = ("fr", "nl", "de")

HIERARCHY_COLUMNS = tuple(
    ["municipality_code"]
    + [f"municipality_name_{lang}" for lang in LANGS]
    + [
        c
        for level in ("district", "province", "region")
        for c in [f"{level}_code"] + [f"{level}_name_{lang}" for lang in LANGS]
    ]
)

INT_TRANSACTION_COLUMNS = (
    "municipality_code",
    "municipality_name_local",
    "year",
    "quarter",
    "property_type",
    "n_transactions",
    "median_price",
    "price_q1",
    "price_q3",
) + HIERARCHY_COLUMNS[1:]
