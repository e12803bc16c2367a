"""Test mapping source headers to the canonical sales columns."""

import pytest

from tests.samples import SCHEMAS
from tillcast.aliases import default_aliases
from tillcast.errors import InputError
from tillcast.operators.headers import Aliases, standardize_columns
from tillcast.schema import SALES_COLUMNS


@pytest.fixture(scope="module")
def aliases(spark):
    return Aliases.load(default_aliases(spark))


def test_default_aliases_cover_all_columns_without_conflicts(aliases):
    assert aliases.canonical_names == set(SALES_COLUMNS)
    assert not aliases.contested


@pytest.mark.parametrize(
    "expected",
    [
        {
            "UnitPrice": "price_per_unit",
            "Brand Name": "brand",
            "Store": "location",
            "Item": "item",
            "Qty": "quantity",
        },
        {"Quantty": "quantity", "Some.Other `Column`": "Some.Other `Column`"},
        {
            "gender_segment": "gender_segment",
            "Gender": "gender",
            "Amount": "total_spent",
            "Total": "Total",
        },
    ],
)
def test_standardize_columns_renames_and_preserves_order(spark, aliases, expected):
    df = spark.createDataFrame([tuple(range(len(expected)))], list(expected))
    assert standardize_columns(df, aliases).columns == list(expected.values())


def test_alias_conflict_resolves_to_highest_id_and_is_logged(spark, caplog):
    entries = [
        ("10", "Maker", "brand"),
        ("9", "maker", "item"),
        ("1", "brand", "brand"),
    ]
    aliases = Aliases.load(
        spark.createDataFrame(
            entries, SCHEMAS["header_aliases"].replace("bigint", "string")
        )
    )
    assert aliases.columns["maker"] == "brand"
    assert "claimed by item and brand" in caplog.text


def test_loading_aliases_raises_on_missing_columns(spark):
    with pytest.raises(InputError, match="alias_name"):
        Aliases.load(spark.range(1))
