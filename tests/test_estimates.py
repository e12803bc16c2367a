"""Test that sketch estimates stay within their stated error bounds of the exact values."""

import math

import pytest

from tests.comparing import run_sql
from tillcast.queries import ledger
from tillcast.queries.fragments_sql import expand_template, trim_to_null
from tillcast.queries.ledger_sql import VALID_LINES
from tillcast.schema import MEASURE_COLUMNS

COLUMN_CELLS_SQL = (
    "SELECT line_id, source_file, category, '@' AS column_name, @ AS x FROM valid"
)
CELLS_CTE = f"WITH {VALID_LINES}, cells AS ({expand_template(COLUMN_CELLS_SQL, MEASURE_COLUMNS, ' UNION ALL ')})"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, *key_columns: str) -> dict:
    return {tuple(row[name] for name in key_columns): row for row in table.to_pylist()}


def is_near_quantile(
    estimate: float, quantile: float, sorted_values: list[float]
) -> bool:
    n = len(sorted_values)
    min_rank = max(math.floor((quantile - 0.01) * n), 1)
    max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def get_sorted_values(data_dir: str, *key_columns: str) -> dict:
    query = f"{CELLS_CTE} SELECT {', '.join(key_columns)}, list(x ORDER BY x) AS xs FROM cells WHERE x IS NOT NULL GROUP BY ALL"
    return {
        group: row["xs"]
        for group, row in index_by_key(run_sql(query, data_dir), *key_columns).items()
    }


def test_approx_quartiles_are_within_tolerance(spark, data_dir):
    key_columns = ("source_file", "category", "column_name")
    estimated = index_by_key(
        ledger.approx_outlier_bounds(spark, data_dir).toArrow(), *key_columns
    )
    exact = get_sorted_values(data_dir, *key_columns)
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        assert row["n_values"] == len(exact[group])
        assert all(
            is_near_quantile(row[name], n / 4, exact[group])
            for n, name in enumerate(["q1", "median", "q3"], 1)
        )
        assert (row["lower_bound"] is None) == (row["q1"] == row["q3"])


def test_approx_median_imputation_is_within_tolerance(spark, data_dir):
    values = get_sorted_values(data_dir, "column_name", "source_file")
    values |= get_sorted_values(data_dir, "column_name", "source_file", "category")
    imputations = index_by_key(
        ledger.approx_median_imputation(spark, data_dir).toArrow(),
        "line_id",
        "column_name",
    )
    for null_cell in run_sql(
        f"{CELLS_CTE} FROM cells WHERE x IS NULL", data_dir
    ).to_pylist():
        file_key = (null_cell["column_name"], null_cell["source_file"])
        if file_key in values:
            basis, group = (
                ("category", key)
                if (key := (*file_key, null_cell["category"])) in values
                else ("file", file_key)
            )
            imputation = imputations.pop(
                (null_cell["line_id"], null_cell["column_name"])
            )
            assert (imputation["basis"], imputation["n_values"]) == (
                basis,
                len(values[group]),
            )
            assert is_near_quantile(imputation["fill_value"], 0.5, values[group])
    assert not imputations


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    estimated = index_by_key(
        ledger.approx_distinct_profile(spark, data_dir).toArrow(), "source_file"
    )
    exact = index_by_key(
        run_sql(
            f"""
        SELECT coalesce(source_file, 'ALL') AS name, count(*) AS n_lines, count(DISTINCT customer_id) AS customers,
               count(DISTINCT {trim_to_null("transaction_id")}) AS transaction_ids,
               count(DISTINCT {trim_to_null("category")}) AS categories
        FROM ledger_lines GROUP BY ROLLUP (source_file)""",
            data_dir,
        ),
        "name",
    )
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key]["n_lines"] == row["n_lines"]
        for column in ("customers", "transaction_ids", "categories"):
            assert estimated[key][column] == pytest.approx(row[column], rel=0.05)
