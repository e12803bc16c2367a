"""Compare each query with its reference SQL, where one exists, on sample, edge-case and empty tables."""

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, comparisons
from tillcast.operators.lookups import BROADCAST_BYTES, ROWS_PER_TASK
from tillcast.queries import (
    demand,
    demand_sql,
    inbox,
    inbox_sql,
    ledger,
    ledger_sql,
    runs,
    runs_sql,
    shops,
    shops_sql,
    text_rows,
    text_rows_sql,
)

SQL_MODULES = {
    demand: demand_sql,
    inbox: inbox_sql,
    ledger: ledger_sql,
    runs: runs_sql,
    shops: shops_sql,
    text_rows: text_rows_sql,
}
QUERY_SQL_PAIRS = {
    name: (query, getattr(sql_module, name.upper()))
    for query_module, sql_module in SQL_MODULES.items()
    for name, query in vars(query_module).items()
    if not name.startswith("_")
    and callable(query)
    and hasattr(sql_module, name.upper())
}
# Together, these queries cover every code path that normally runs only on large inputs.
SIZE_DEPENDENT_QUERIES = (
    "clean_each_file",
    "dedup_within_file",
    "outlier_bounds_report",
    "combine_cleaned_files",
    "past_only_cleaning",
    "csv_record_scan",
    "anomaly_alert_table",
    "upsert_published_facts",
    "late_sales_restatement",
    "cleaning_change_log",
    "trace_inbox_records",
    "alert_store_breakdown",
    "resolve_gender_conflicts",
)


def _get_selected_cases(request, data_dir: str) -> dict:
    """Return the requesting class's test cases that are selected in this pytest session."""
    names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    )
    return {name: (*QUERY_SQL_PAIRS[name], data_dir) for name in names}


@pytest.mark.parametrize(
    "other",
    [[1.0, 2.0], [1.0, 1.0, None], [1.0, 2.000001, None], [1.0, 2.0, float("nan")]],
)
def test_assert_same_rows_ignores_order_but_detects_mismatches(other):
    expected = pa.table({"x": [1.0, 2.0, None]})
    assert_same_rows(pa.table({"x": [None, 2.0, 1.0]}), expected)
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": other}), expected)


class TestOnSmallTables:
    @pytest.fixture(scope="class", params=["sample_dir", "odd_dir", "empty_dir"])
    @classmethod
    def outcomes(cls, request, spark):
        with comparisons(
            spark, _get_selected_cases(request, request.getfixturevalue(request.param))
        ) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
    def test_query_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


class TestAsIfTablesWereHuge:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, odd_dir):
        low_threshold_session = spark.newSession()
        low_threshold_session.conf.set(BROADCAST_BYTES[0], "-1")
        low_threshold_session.conf.set(ROWS_PER_TASK[0], "300")
        with comparisons(
            low_threshold_session, _get_selected_cases(request, odd_dir)
        ) as futures:
            yield futures

    @pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
    def test_query_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()
