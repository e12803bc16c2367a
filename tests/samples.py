"""Builders for small test input tables. All data is synthetic, including corrupt records and misspelt headers."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillcast.schema import AMOUNT_COLUMNS, LABEL_COLUMNS, LINE_SCHEMA, SALES_COLUMNS

_DAILY_BASE_SCHEMA = "shop_id bigint, date date, category string, actual_units double"
SCHEMAS = {
    "inbox_files": "file_name string, arrived_at timestamp_ntz, header array<string>",
    "inbox_records": "record_id bigint, file_name string, csv_text string",
    "header_aliases": "alias_id bigint, alias_name string, canonical_name string",
    "till_rows": "row_id bigint, source_file string, "
    + ", ".join(f"{name} string" for name in SALES_COLUMNS),
    "ledger_lines": LINE_SCHEMA,
    "shop_forecasts": f"{_DAILY_BASE_SCHEMA}, online_model_forecast double, prophet_forecast double, revenue double, n_transactions bigint",
    "shop_flags": f"{_DAILY_BASE_SCHEMA}, z_score double, z_score_flag boolean, isolation_forest_flag boolean, any_anomaly boolean, "
    "anomaly_type string",
    "published_facts": f"{_DAILY_BASE_SCHEMA}, revenue double, online_model_forecast double, production_forecast double, production_model string, "
    "z_score double, any_anomaly boolean, anomaly_type string",
    "published_dates": "shop_id bigint, date date",
    "published_kpis": "shop_id bigint, category string",
    "published_scores": "shop_id bigint, score_scope string, category string, model string",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

START_DATETIME = datetime(2024, 1, 1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``START_DATETIME``, the Monday on which all hand-written histories start."""
    return (START_DATETIME + timedelta(days=offset)).date()


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_sale(
    sale_day: int = 0,
    quantity: float | None = 1.0,
    arrived: int | None = None,
    **overrides,
) -> dict:
    """Build a typed sales line. By default, the unit price is 10 and the line arrives the day after the sale."""
    return {
        "source_file": "a.csv",
        "category": "Tea",
        "quantity": quantity,
        "selling_price": 10.0,
        "total_spent": quantity and 10.0 * quantity,
        "transaction_date": START_DATETIME + timedelta(days=sale_day),
        "arrived_at": START_DATETIME
        + timedelta(days=sale_day + 1 if arrived is None else arrived, hours=2),
    } | overrides


def make_weekly_sales(n_days: int, category: str = "Tea") -> list[dict]:
    """Generate one sale per day with weekly seasonality and random noise."""
    rng = random.Random(category)
    return [
        make_sale(n, 20.0 + 10 * (n % 7 >= 5) + rng.randint(0, 4), category=category)
        for n in range(n_days)
    ]


def with_line_ids(sales: list[dict]) -> list[dict]:
    """Return the sales with a sequential ``line_id`` starting at 1."""
    return [{"line_id": line_id} | sale for line_id, sale in enumerate(sales, start=1)]


def lines(spark: SparkSession, sales: list[dict]) -> DataFrame:
    """Create a DataFrame of sales lines with ``LINE_SCHEMA``."""
    return spark.createDataFrame(
        make_arrow_table("ledger_lines", with_line_ids(sales)), LINE_SCHEMA
    )


def get_column_values(df: DataFrame, column: str, order_by: str = "line_id") -> list:
    """Collect the values of ``column``, sorted by the ``order_by`` column."""
    return df.toArrow().sort_by(order_by)[column].to_pylist()


def format_csv_record(cells: list) -> str:
    """Serialize the cells as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def write_sales_file(
    path: Path, first_day: int, n_days: int, prefix: str = "T", units: int = 5
) -> None:
    """Write a CSV file with one tea sale per day."""
    records = (
        f"{prefix}{n},tea,{day(n):%d/%m/%Y},{units + n % 3},$2.50"
        for n in range(first_day, first_day + n_days)
    )
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(["Order ID,Dept,Order Date,Qty,Unit Price", *records, ""])
    )


_LABELS = [
    "Tea",
    "Tea",
    "Tea",
    " tea\xa0",
    "TEA",
    "in-store",
    "children's 3rd",
    "ÉCOLE",
    "чай",
    "茶",
    "b2b  shop",
    "Unknown",
    'a, "b"\nc',
    "ALL",
    "NONE",
    "nan",
    "<na>",
    "",
    "\t",
    None,
]
_GENDERS = [
    "M",
    " male",
    "Male",
    "Female",
    "Women",
    "Boys & Girls",
    "men/women",
    "other",
    "Unknown",
    " ",
    None,
]
_AMOUNTS = [
    "1",
    "2",
    "2",
    "3",
    "3 pcs",
    "2.5",
    ".5",
    "4.",
    "$1,234.50",
    "(5)",
    "1e5",
    "0",
    "$-5",
    "abc",
    "9" * 400,
    None,
]
_NUMBERS = [
    1.0,
    2.0,
    2.0,
    3.0,
    3.0,
    4.0,
    2.5,
    0.5,
    7.25,
    300.0,
    0.0,
    -1.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
_DISCOUNTS = [
    ["0", "1", "yes"],
    ["15%", "0.9", "-5", "150", " No "],
    ["0.2", "1", "junk"],
    ["true", "f", None],
]
_DATE_FORMATS = [
    "%Y-%m-%d",
    " %d/%m/%Y ",
    "%d.%m.%y %H:%M",
    "%d %b %Y",
    "%B %d, %Y",
    "%Y%m%d",
    "%Y/%m/%dT%H:%M:%S",
]
_EDGE_CASE_DATES = [
    "12/25/2024",
    "31/02/2024",
    "2024/13/02",
    "2024-12-01 24:00",
    "2024-12-01T10:00Z",
    "1500-01-01",
    "45000",
    None,
]


def _make_edge_case_ids(rng: random.Random, index: int) -> dict:
    """Generate a row's ids and labels with skew: about a third of rows share a file, and many share a customer or id."""
    return {name: rng.choice(_LABELS) for name in LABEL_COLUMNS} | {
        "source_file": rng.choice(
            [
                "big.csv",
                "big.csv",
                "B.csv",
                "é.csv",
                "no ids.csv",
                "no price.csv",
                "thin.csv",
            ]
        ),
        "transaction_id": rng.choice(
            [*[f"T{index}"] * 8, f" T{index // 2}\t", f"t{index - 1}", "T0", " ", None]
        ),
        "customer_id": rng.choice(
            ["WALK-IN", None, "", *(f"C{rng.randrange(300)}" for _ in range(4))]
        ),
        "country": rng.choice(["us", " usa ", "south korea", "nan", "éa", " ", None]),
        "gender": rng.choice(_GENDERS),
    }


def _drop_columns_missing_from_file(row: dict) -> dict:
    missing_columns = {
        "no ids.csv": ("transaction_id", "selling_price", "item", "brand"),
        "no price.csv": (
            "selling_price",
            "price_per_unit",
            "cost_price",
            "item",
            "channel",
        ),
        "B.csv": ("total_spent", "selling_price", "price_per_unit", "item"),
        "thin.csv": ("quantity", "item"),
    }
    return {
        name: value
        for name, value in row.items()
        if name not in missing_columns.get(row["source_file"], ())
    }


def _make_edge_case_text_rows(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(900):
        row = _make_edge_case_ids(rng, i) | {
            name: rng.choice(_AMOUNTS) for name in AMOUNT_COLUMNS
        }
        sold_at = datetime(2024, 11, 1, 9, 30) + timedelta(days=rng.randrange(70))
        row["transaction_date"] = (
            sold_at.strftime(rng.choice(_DATE_FORMATS))
            if i % 9
            else rng.choice(_EDGE_CASE_DATES)
        )
        row["discount_applied"] = rng.choice(_DISCOUNTS[len(row["source_file"]) % 4])
        rows += [_drop_columns_missing_from_file(row)] * rng.choice([1, 1, 1, 1, 2, 3])
    return [
        row | {"row_id": row_id}
        for row, row_id in zip(rows, rng.sample(range(-50, 5000), len(rows)))
    ]


def _make_edge_case_sales(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(1500):
        row = _make_edge_case_ids(rng, i) | {
            name: rng.choice(_NUMBERS) for name in AMOUNT_COLUMNS
        }
        sold_at = datetime(2024, 6, 1) + timedelta(
            days=rng.randrange(230), hours=rng.choice([0, 13])
        )
        rows.append(
            _drop_columns_missing_from_file(
                row
                | {
                    "total_spent": row["total_spent"] and abs(row["total_spent"]),
                    "transaction_date": sold_at if i % 40 else None,
                    "arrived_at": sold_at
                    + timedelta(days=rng.choice([*[1] * 12, 0, 2, 3, 30, -2])),
                    "discount_applied": rng.choice(
                        [0.0, 0.25, 1.5, -0.5, math.nan, None]
                    ),
                }
            )
        )
    constant_sales = [
        make_sale(sale_day, 0.1, category="Same every day")
        for sale_day in range(330, 380)
    ]
    return with_line_ids(
        [*rows, *rows[:30], *constant_sales, make_sale(370, 0.0, category="One day")]
    )


def _make_edge_case_inbox(rows: list[dict]) -> dict[str, list[dict]]:
    spellings = {
        "transaction_id": "Order-ID",
        "quantity": "Quantty",
        "category": "\N{BOM}Category",
        "brand": "maker",
    }
    files, records = [], []
    for i, file_name in enumerate(sorted({row["source_file"] for row in rows})):
        file_rows = [row for row in rows if row["source_file"] == file_name]
        columns = [column for column in SALES_COLUMNS if column in file_rows[0]][
            :: (-1) ** i
        ]
        header = [
            "Sex",
            *(spellings.get(column, column.upper()) for column in columns),
            None,
            "Till, No",
        ]
        files.append(
            {
                "file_name": file_name,
                "header": header,
                "arrived_at": datetime(2025, 1, 3) - timedelta(i),
            }
        )
        texts = [
            format_csv_record(
                ["x", *(row[column] for column in columns), "N/A", row["row_id"] % 2]
            )
            for row in file_rows
        ]
        texts[5:5] = [
            None,
            " ",
            '"never closed',
            'x,"T1"junk',
            ",".join("1" * 40),
            "x,short",
            'x,5" nail',
        ]
        records += [{"file_name": file_name, "csv_text": text} for text in texts]
    invalid_files = {
        "~$lock.xlsx": ["qty"],
        "Retail_Sales_Cleaned.CSV": [],
        "empty.csv": None,
        ".a": ["-"],
    }
    for file_name, header in invalid_files.items():
        files.append(
            {"file_name": file_name, "header": header, "arrived_at": START_DATETIME}
        )
        records.append({"file_name": file_name, "csv_text": "1"})
    records.append({"file_name": "unlisted.csv", "csv_text": "1"})
    aliases = [
        *zip(SALES_COLUMNS, SALES_COLUMNS),
        ("orderID", "transaction_id"),
        ("sex", "gender"),
    ]
    aliases += [("Maker", "item"), ("maker", "brand")]
    return {
        "inbox_files": files,
        "inbox_records": [
            record | {"record_id": 3 * i} for i, record in enumerate(records)
        ],
        "header_aliases": [
            {"alias_id": n, "alias_name": a, "canonical_name": c}
            for n, (a, c) in enumerate(aliases)
        ],
    }


def _make_edge_case_shops(rng: random.Random) -> dict[str, list[dict]]:
    """Generate valid shops plus, for each table, shops with no rows, a missing row, a duplicate row or null keys."""
    metric_values = [0.0, 1.0, 2.0, 2.0, 5.5, 9.0, math.nan, math.inf, None]
    daily_rows = [
        {
            "shop_id": shop_id,
            "date": day(360 + offset),
            "category": category,
            "n_transactions": offset,
        }
        | {
            name: rng.choice(metric_values)
            for name in ("actual_units", "revenue", "production_forecast")
        }
        | {"online_model_forecast": rng.choice(metric_values)}
        | {"prophet_forecast": rng.choice(metric_values) if shop_id % 2 else None}
        | {
            name: rng.choice([True, False, None])
            for name in ("z_score_flag", "isolation_forest_flag", "any_anomaly")
        }
        | {
            "z_score": rng.choice([-2.0, *metric_values]),
            "anomaly_type": rng.choice(["a;b", "", None]),
        }
        for shop_id in range(30)
        for category in ("ALL", "", ' x,"y"\r\n')[: 1 + shop_id % 3]
        for offset in range(4 if shop_id == 29 else 12)
    ]
    daily_rows[-20]["revenue"] = -1.0
    models = ("online_sgd", "seasonal_naive_7d", "production_selection")
    tables = dict.fromkeys(
        ["shop_forecasts", "shop_flags", "published_facts", "published_dates"],
        daily_rows,
    ) | {
        "published_kpis": [row for row in daily_rows if row["n_transactions"] == 0],
        "published_scores": [
            {"shop_id": shop_id, "model": model}
            for shop_id in range(31)
            for model in models
        ],
    }
    for i, (name, rows) in enumerate(tables.items()):
        _, missing_row, duplicate_row, null_key_row = (
            next(row for row in rows if row["shop_id"] == 4 * i + n) for n in range(4)
        )
        remaining_rows = [
            row for row in rows if row["shop_id"] != 4 * i and row is not missing_row
        ]
        tables[name] = [
            *remaining_rows,
            duplicate_row,
            null_key_row | {"date": None},
            null_key_row | {"category": None},
        ]
    return tables


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables with many nulls, blanks, duplicates, non-finite numbers, non-Latin strings and skewed keys."""
    rng = random.Random(seed)
    rows = _make_edge_case_text_rows(rng)
    return (
        {"till_rows": rows, "ledger_lines": _make_edge_case_sales(rng)}
        | _make_edge_case_inbox(rows)
        | _make_edge_case_shops(rng)
    )
