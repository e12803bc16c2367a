"""Test the scalar column functions. All inputs, including malformed ones, are synthetic."""

import math
from datetime import datetime
from difflib import SequenceMatcher

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.samples import make_arrow_table, get_column_values, format_csv_record
from tillcast.functions import csv_text, names, numbers, text
from tillcast.operators import parsing

# Each Hypothesis example is a whole column of values, so a few examples are enough.
hypothesis_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def evaluate(spark, function, values, dtype="string") -> list:
    df = spark.createDataFrame(
        pa.table({"n": range(len(values)), "x": pa.array(values, dtype)})
    )
    return get_column_values(df.select("n", function("x").alias("y")), "y", "n")


def assert_parsed(spark, column: str, expected: dict) -> None:
    df = spark.createDataFrame(
        make_arrow_table(
            "till_rows", [{"row_id": n, column: raw} for n, raw in enumerate(expected)]
        )
    )
    assert (
        dict(
            zip(
                expected,
                get_column_values(
                    parsing.parse_rows(df).select("row_id", column), column, "row_id"
                ),
            )
        )
        == expected
    )


@hypothesis_settings
@given(
    st.lists(
        st.none() | st.text("a!~é\x1f" + text.WHITE_SPACE, max_size=3), min_size=60
    )
)
def test_trim_and_is_blank_match_python_strip(spark, values):
    stripped = [value and value.strip(text.WHITE_SPACE) for value in values]
    assert evaluate(spark, text.trim, values) == stripped
    assert evaluate(spark, text.is_blank, values) == [not value for value in stripped]


def test_labels_are_normalized(spark):
    assert_parsed(
        spark,
        "category",
        {
            " in-store\xa0": "In-Store",
            "3rd": "3Rd",
            "ÉCOLE": "École",
            "children's": "Children'S",
            "ΟΔΟΣ": "Οδος",
            "a  b": "A  B",
            "x" * 50_000: "X" + "x" * 49_999,
            "NONE": None,
            "<NA>": None,
            "\t": None,
            None: None,
        },
    )


def test_gender_country_and_channel_are_standardized(spark):
    assert_parsed(
        spark,
        "gender",
        {
            "M": "Male",
            "Women": "Female",
            "Boys & Girls": "Kids",
            "other": "Other",
            "nan": None,
        },
    )
    assert_parsed(
        spark,
        "country",
        {
            " us": "US",
            "nan": "NAN",
            "none": "None",
            "south korea": "South Korea",
            " ": None,
        },
    )
    assert_parsed(
        spark,
        "channel",
        {
            "on-line__shop": "On Line Shop",
            "b2b 24 h": "B2B 24 H",
            "café": "Caf",
            "--": None,
        },
    )


def test_amount_parsing_extracts_first_number(spark):
    assert_parsed(
        spark,
        "quantity",
        {
            "$1,234.50": 1234.5,
            "-$5": 5.0,
            "$-5": -5.0,
            "1e5": 1.0,
            "(5)": 5.0,
            "5.": 5.0,
            ".5": 0.5,
            "12,5": 125.0,
            "abc": None,
            "٣": None,
            "9" * 400: None,
            None: None,
        },
    )


def test_date_parsing_prefers_day_first(spark):
    jan_5 = datetime(2024, 1, 5)
    valid_dates = dict.fromkeys(
        [
            "2024-01-05",
            "05/01/2024",
            "5.1.24",
            "5 JAN 2024",
            "January 5, 2024",
            "20240105",
        ],
        jan_5,
    )
    invalid_dates = [
        "2024/13/02",
        "31/02/2024",
        "45000",
        "2024-01-05T10:00Z",
        "2024-01-05 24:00",
        "1500-01-01",
        "none",
    ]
    assert_parsed(
        spark,
        "transaction_date",
        valid_dates
        | dict.fromkeys(invalid_dates)
        | {
            "12/25/2024": datetime(2024, 12, 25),
            "2024": datetime(2024, 1, 1),
            " 5-1-2024 3:45 ": datetime(2024, 1, 5, 3, 45),
            # This time falls in a daylight saving gap in the session time zone.
            "2024-09-08 00:30": datetime(2024, 9, 8, 0, 30),
        },
    )


def test_round_half_even_tolerates_floating_point_error(spark):
    values = [0.125, 0.135, 2.675, 1.005, 0.1251, -0.125, math.inf, None]
    rounded = evaluate(
        spark, lambda column: numbers.round_half_even(column, 2), values, "double"
    )
    assert rounded == [0.12, 0.14, 2.68, 1.0, 0.13, -0.12, math.inf, None]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a ,"\n\r\\é', max_size=5), min_size=1, max_size=4),
        min_size=40,
    )
)
def test_csv_cells_round_trip(spark, rows):
    records = [format_csv_record(cells) for cells in rows]
    assert evaluate(spark, csv_text.split_cells, records) == rows
    assert not any(evaluate(spark, csv_text.is_badly_quoted, records))


def test_opening_quote_is_recognized_only_at_cell_start(spark):
    expected = {
        'a,"b': True,
        '"a"b,c': True,
        '"a""': True,
        '5" nail,b': False,
        ' "a': False,
        '"' * 200_000: False,
    }
    assert evaluate(spark, csv_text.is_badly_quoted, list(expected)) == list(
        expected.values()
    )


def test_header_names_ignore_case_and_separators(spark):
    spellings = ["Order-ID", "orderID", " Order  Id ", "\N{BOM}order_id"]
    assert evaluate(spark, names.normal_name, [*spellings, "%", None]) == [
        "order_id"
    ] * 4 + ["", ""]


@hypothesis_settings
@given(*[st.lists(st.text("abc_", min_size=1, max_size=8), min_size=20)] * 2)
def test_closest_spelling_matches_brute_force(spark, queries, candidates):
    expected = [
        max(
            (SequenceMatcher(None, candidate, query, False).ratio(), candidate)
            for candidate in candidates
        )[1]
        for query in queries
    ]
    assert (
        evaluate(
            spark,
            lambda column: names.find_closest_spelling(
                col(column), candidates
            ).spelling,
            queries,
        )
        == expected
    )
