"""Test atomic multi-table publishing and write/read round trips."""

import math
from datetime import datetime

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.samples import get_column_values, lines, make_sale
from tillcast.errors import ConcurrentRunError, InputError
from tillcast.queries.ledger import load_lines
from tillcast.sources.journal import CommitLog
from tillcast.sources.shards import export_shards, read_shards
from tillcast.sources.store import Store, month_partition
from tillcast.sources.tables import read_first_available


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def publish(store: Store, file_format: str = "parquet", **tables):
    with store.draft() as draft:
        draft.write_all(tables, file_format)
        return draft.commit()


def test_uncommitted_version_is_invisible_and_rolled_back_on_error(
    spark, store, tmp_path
):
    publish(store, a=spark.range(1), b=spark.range(1))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(RuntimeError), store.draft() as draft:
        draft.write("a", spark.range(5))
        assert store.current().read("a").count() == 1
        raise RuntimeError
    assert set(tmp_path.rglob("*")) == paths_before


def test_only_first_concurrent_commit_succeeds(spark, store):
    with store.draft() as stale_draft:
        stale_draft.write("a", spark.range(5))
        publish(store, a=spark.range(1))
        with pytest.raises(ConcurrentRunError):
            stale_draft.commit()
    assert store.current().read("a").count() == 1


def test_only_paths_unreferenced_by_retained_versions_are_obsolete(
    spark, store, tmp_path
):
    spark.range(2).write.parquet(str(tmp_path / "elsewhere"))
    sales_df = lines(spark, [make_sale(0), make_sale(40)])
    versions = []
    for months in (["202401", "202402"], ["202402"], ["202402"]):
        with store.draft() as draft:
            draft.adopt("adopted", str(tmp_path / "elsewhere"))
            draft.write_months(
                "sales",
                sales_df.filter(month_partition("transaction_date").isin(months)),
                "transaction_date",
                months,
            )
            versions.append(draft.commit())
    february_paths = [
        f"file:{version.paths('sales', ['202402'])[0]}" for version in versions
    ]
    with store.draft() as uncommitted_draft:
        uncommitted_draft.write("sales", sales_df)
        assert store.obsolete(keep=3) == []
        assert store.obsolete(keep=2) == february_paths[:1]
        assert store.obsolete() == [
            february_paths[0],
            february_paths[1].partition("/sales/")[0],
        ]


def test_commit_log_returns_latest_record(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(10):
        assert commit_log.latest() == (version, {"n": version} if version else {})
        commit_log.append({"n": version + 1}, after=version)


def test_csv_round_trip_preserves_values(spark, store):
    texts = ["", None, " padded ", 'a,"b"\r\nc\n', "back\\slash", "#hash", "茶"]
    amounts = [math.nan, None, math.inf, -math.inf, 0.1 + 0.2, 1e-300, -1.0]
    timestamp = datetime(2024, 9, 8, 0, 30, 1, 999_999)
    sales_df = lines(
        spark,
        [
            make_sale(item=text, quantity=n, transaction_date=timestamp)
            for text, n in zip(texts, amounts)
        ],
    )
    assert_same_rows(publish(store, "csv", sales=sales_df).read("sales"), sales_df)


def test_shards_are_filled_to_row_limit_in_date_order(spark, store, odd_dir, tmp_path):
    export = export_shards(
        load_lines(spark, odd_dir), store, ["line_id"], shard_rows=500
    )
    assert export.info["shards"] == len(list(tmp_path.rglob("*.csv"))) == 4
    expected = run_sql(
        """
        SELECT line_id, place // 500 + 1 AS shard, place % 500 + 1 AS row_in_shard, transaction_date, total_spent,
               nullif(product_name, '') AS product_name
        FROM (SELECT *, row_number() OVER (ORDER BY transaction_date NULLS LAST, line_id) - 1 AS place
              FROM ledger_lines)
    """,
        odd_dir,
    )
    assert_same_rows(read_shards(export).select(*expected.column_names), expected)


def test_read_first_available_skips_unreadable_paths(spark, tmp_path, caplog):
    # Create a deliberately corrupt Parquet file.
    (tmp_path / "broken.parquet").write_text("not a table")
    (tmp_path / "sales.csv").write_text("line_id\n7\n")
    candidates = [
        str(tmp_path / name) for name in ("absent", "broken.parquet", "sales.csv")
    ]
    assert get_column_values(
        read_first_available(spark, candidates, "sales"), "line_id"
    ) == ["7"]
    assert "broken.parquet" in caplog.text
    with pytest.raises(InputError, match="no readable sales"):
        read_first_available(spark, candidates[:2], "sales")
