"""The sales schema and the column groups that determine which rules apply to each column."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillcast.errors import InputError

# The canonical sales columns, in output order.
SALES_COLUMNS = (
    "transaction_id",
    "customer_id",
    "category",
    "product_name",
    "item",
    "brand",
    "cost_price",
    "selling_price",
    "price_per_unit",
    "quantity",
    "total_spent",
    "payment_method",
    "country",
    "location",
    "region",
    "state",
    "city",
    "transaction_date",
    "discount_applied",
    "gender",
    "channel",
)

LABEL_COLUMNS = (
    "category",
    "item",
    "product_name",
    "brand",
    "payment_method",
    "location",
    "gender",
    "channel",
    "city",
    "state",
    "region",
)
AMOUNT_COLUMNS = (
    "cost_price",
    "selling_price",
    "price_per_unit",
    "quantity",
    "total_spent",
)
ADDRESS_COLUMNS = ("state", "city", "region")

# Data type of each sales column after parsing.
SALES_TYPES = (
    dict.fromkeys(SALES_COLUMNS, "string")
    | dict.fromkeys([*AMOUNT_COLUMNS, "discount_applied"], "double")
    | {"transaction_date": "timestamp_ntz"}
)
LINE_SCHEMA = (
    "line_id bigint, source_file string, arrived_at timestamp_ntz, "
    + ", ".join(f"{name} {dtype}" for name, dtype in SALES_TYPES.items())
)

# Unit price columns, in order of precedence.
PRICE_COLUMNS = ("selling_price", "price_per_unit", "cost_price")
# Numeric columns that are median-imputed and capped at IQR bounds.
MEASURE_COLUMNS = ("quantity", "price_per_unit", "cost_price", "selling_price")
# Label columns whose missing values are filled with "Unknown".
IMPUTED_LABEL_COLUMNS = ("payment_method", "location", "gender", "channel", "brand")
# Columns a file must contain to be used for forecasting, in addition to a total or a price.
REQUIRED_COLUMNS = ("category", "transaction_date", "quantity")
# Columns retained in the cleaned table regardless of sparsity.
ALWAYS_RETAINED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "gender",
    "country",
    "region",
    "state",
    "city",
)

DATE_PART_COLUMNS = (
    "transaction_year",
    "transaction_month",
    "transaction_day",
    "transaction_day_name",
)
GENDER_FLAGS = ("gender_conflict_flag", "gender_resolved_by_mode")
ADDRESS_FLAGS = ("address_conflict_flag", "address_resolved_by_most_recent")

# Position columns for records, text rows and typed lines, respectively.
POSITION_COLUMNS = ("record_id", "row_id", "line_id")


def imputed_flags(columns: Iterable[str]) -> list[str]:
    """Return the names of the flag columns that mark imputed or recomputed values in ``columns``."""
    return [f"{name}_was_imputed" for name in columns]


def shop_key_columns(df: DataFrame) -> list[str]:
    """Return ``["shop_id"]`` for a multi-shop table, or an empty list for a single-business table."""
    return ["shop_id"] if "shop_id" in df.columns else []


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` if it contains all of ``columns``; otherwise fail fast with ``InputError``."""
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise InputError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )
    return df
