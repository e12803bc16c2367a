"""Test the cleaning rules on examples small enough to verify by hand."""

import math

import pytest

from tests.samples import get_column_values, lines, make_sale
from tillcast.operators import parsing, past_only, repair
from tillcast.operators.dedup import dedup_by_id
from tillcast.operators.file_columns import with_file_metadata
from tillcast.operators.groups import LargeGroups, SmallGroups
from tillcast.operators.refits import RefitCalendar
from tillcast.schema import PRICE_COLUMNS


@pytest.fixture(params=[SmallGroups, LargeGroups])
def groups(request):
    return request.param()


def test_discount_scale_is_inferred_per_file(spark, groups):
    rates_by_file = {
        "flags": {"0": 0.0, "1": 0.1},
        "percent": {"0.9": 0.009, "15": 0.15, " Yes": 0.1, "-5": 0.0, "150%": 1.0},
        "rates": {"0.2": 0.2, "1": 1.0, "junk": None},
    }
    raw_rows = [(name, text) for name, rates in rates_by_file.items() for text in rates]
    columns = ["line_id", "source_file", "discount_applied"]
    df = spark.createDataFrame([(n, *row) for n, row in enumerate(raw_rows)], columns)
    scaled = get_column_values(
        parsing.scale_discounts(parsing.read_discounts(df), groups), "discount_applied"
    )
    assert scaled == pytest.approx(
        [rate for rates in rates_by_file.values() for rate in rates.values()]
    )


def test_imputes_category_median_with_file_median_fallback(spark, groups):
    sales = [
        make_sale(0, 10.0),
        make_sale(0, 20.0),
        make_sale(0, None),
        make_sale(0, 90.0, category="Jam"),
        make_sale(0, None, category="Oil"),
    ]
    imputed_df = repair.impute_medians(
        lines(spark, [*sales, make_sale(0, None, source_file="b.csv")]), groups
    )
    assert get_column_values(imputed_df, "quantity") == [10, 20, 15, 90, 20, None]
    assert get_column_values(imputed_df, "quantity_was_imputed") == [
        False,
        False,
        True,
        False,
        True,
        False,
    ]


def test_outliers_are_capped_unless_iqr_is_zero(spark, groups):
    sales = [make_sale(0, units) for units in (1.0, 2.0, 3.0, 4.0, 100.0, None)]
    sales += [
        make_sale(0, units, category="Jam") for units in (2.5, 2.5, 2.5, 2.5, 100.0)
    ]
    capped_df = repair.cap_outliers(lines(spark, sales), groups)
    assert get_column_values(capped_df, "quantity") == [
        1,
        2,
        3,
        4,
        7,
        None,
        2,
        2,
        2,
        2,
        100,
    ]


def test_totals_are_recomputed_only_from_file_price_column(spark):
    sales = [
        make_sale(0, 3.0, discount_applied=0.1),
        make_sale(0, 3.0, discount_applied=7.0),
        make_sale(0, 3.0, total_spent=1.0),
        make_sale(0, 3.0, total_spent=1.0, selling_price=None, cost_price=5.0),
    ]
    recomputed_df = repair.recompute_totals(
        with_file_metadata(lines(spark, sales), PRICE_COLUMNS)
    )
    assert get_column_values(recomputed_df, "total_spent") == [27, 0, 30, 1]


def test_every_line_is_either_valid_or_rejected(spark):
    sales = [
        make_sale(category="\t"),
        make_sale(transaction_date=None),
        make_sale(cost_price=0.0),
        make_sale(0, -1.0),
        make_sale(0, -math.inf),
    ]
    df = repair.nullify_non_finite_numbers(lines(spark, sales))
    reasons = [
        "missing_category",
        "missing_date",
        "impossible_price",
        "impossible_quantity",
    ]
    assert get_column_values(repair.get_rejected_lines(df), "reason") == reasons
    assert get_column_values(repair.get_valid_lines(df), "line_id") == [5]


def test_dedup_prefers_first_file_by_name_and_keeps_blank_ids(spark):
    file_id_pairs = [
        ("b.csv", "T1"),
        ("a.csv", " T1 "),
        ("a.csv", "T1"),
        ("a.csv", " "),
        ("a.csv", " "),
        ("b.csv", "t1"),
    ]
    df = lines(
        spark,
        [
            make_sale(source_file=name, transaction_id=txn_id)
            for name, txn_id in file_id_pairs
        ],
    )
    assert get_column_values(
        dedup_by_id(df, ["source_file", "line_id"]), "line_id"
    ) == [2, 4, 5, 6]


def test_past_only_cleaning_ignores_future_sales(spark):
    calendar = RefitCalendar(28, 365)
    history = [make_sale(n, 1.0 + n % 4) for n in range(22)] + [
        make_sale(22, 500.0),
        make_sale(23, None),
    ]
    df = past_only.with_fit_dates(
        lines(spark, history + [make_sale(24, 900.0)] * 99), calendar
    )
    assert get_column_values(
        past_only.impute_and_cap(df, ["quantity"], calendar), "quantity"
    )[20:24] == [1, 2, 5.625, 2]
