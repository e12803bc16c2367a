"""Test the exact distributed algorithms and query plans that keep jobs fast on large or skewed input."""

import math
import random
import re
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.samples import get_column_values
from tillcast.errors import TillcastError
from tillcast.operators import lookups, ranking
from tillcast.operators.file_columns import describe_files
from tillcast.operators.lookups import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    join_lookup,
    join_sparse_lookup,
    split_by_bloom_filter,
)
from tillcast.queries import demand, text_rows
from tillcast.sources import scratch


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def full_row_shuffles(plan: str) -> int:
    """Count Exchange nodes whose input includes ``product_name``, directly or in the ``finished`` struct."""
    return len(re.findall(r"\) Exchange\nInput .*(?:product_name|finished)#", plan))


def test_range_bucketed_quantiles_match_full_sort(spark):
    rng = random.Random(3)
    samplers = {
        "signs": lambda: rng.choice([-1e300, -2.5, -0.0, 0.0, 5e-324, 1.0, 1e300]),
        "one range": lambda: 1 + rng.random() * 1e-6,
        "spread": lambda: rng.gauss(0, 100),
        None: lambda: 7.0,
    }
    rows = [
        (group, sampler())
        for group, sampler in samplers.items()
        for _ in range(rng.randint(200, 203))
    ]
    rows.append(("single", 2.0))
    values_by_group = defaultdict(list)
    for group, value in rows:
        values_by_group[group].append(value)
    counts_df = ranking.count_values(
        spark.createDataFrame([*rows, ("nulls", None)], "g string, x double"),
        ["g"],
        ["x"],
    )
    actual = ranking.quantile_columns(
        counts_df, ["g"], ["x"], {"low": 0.25, "mid": 0.5, "top": 1.0}
    ).collect()
    assert {group: quantiles for group, *quantiles in actual} == {
        group: pytest.approx(np.quantile(values, [0.25, 0.5, 1]).tolist(), rel=1e-12)
        for group, values in values_by_group.items()
    }


def test_infinity_and_nan_rank_above_all_numbers(spark):
    counts_df = spark.createDataFrame(
        [(x, 2) for x in (math.nan, -math.inf, math.inf, 3.0)], "value double, n bigint"
    )
    assert get_column_values(
        ranking.count_smaller(counts_df, []), "n_smaller", "value"
    ) == [0, 2, 4, 6]


def test_rows_are_numbered_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    unsorted_df = spark.range(500).select((col("id") * 37 % 500).alias("x"))
    assert get_column_values(
        ranking.with_global_row_number(unsorted_df, [col("x")], "place"), "place", "x"
    ) == list(range(1, 501))


def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, configure):
    configure(BROADCAST_BYTES[0], 100)
    configure(ROWS_PER_TASK[0], 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(3000).selectExpr(
        "id AS line_id", "if(id % 3 = 0, NULL, id % 100) AS key"
    )
    lookup_df = spark.range(-1, 50).selectExpr(
        "int(nullif(id, -1)) AS key", "id AS found"
    )
    joined_df = join_lookup(df, lookup_df, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert get_column_values(joined_df, "found") == [
        -1 if n % 3 == 0 else n % 100 if n % 100 < 50 else None for n in range(3000)
    ]
    assert len(set(get_column_values(joined_df, "task")[::3])) > 1


def test_identical_rows_with_skewed_key_are_spread_across_partitions(spark, configure):
    configure(BROADCAST_BYTES[0], -1)
    configure(ROWS_PER_TASK[0], 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = join_lookup(
        spark.range(1000).selectExpr("0L AS id"),
        spark.range(1).selectExpr("id", "7 AS found"),
        ["id"],
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id(), "found").count().collect()
    )
    assert (
        len(partition_counts) > 1
        and sum(row["count"] for row in partition_counts if row.found == 7) == 1000
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "KEY_SLOTS", 16)
    df = spark.range(5000).selectExpr("id", "nullif(id, 4999) AS key")
    keys_df = spark.range(-1, 100).selectExpr("int(nullif(id, -1)) AS key")
    candidate_ids, excluded_ids = (
        get_column_values(split_df, "id", "id")
        for split_df in split_by_bloom_filter(df, keys_df, ["key"])
    )
    assert sorted(candidate_ids + excluded_ids) == list(range(5000))
    assert {*range(100), 4999} < set(candidate_ids) and len(candidate_ids) < 500


@pytest.mark.parametrize("most_keys", [0, 1000], ids=["all rows shuffled", "filtered"])
def test_sparse_lookup_join_matches_rows_without_broadcast(
    spark, configure, monkeypatch, most_keys
):
    configure(BROADCAST_BYTES[0], -1)
    monkeypatch.setattr(lookups, "KEY_SLOTS", 2)
    monkeypatch.setattr(lookups, "MOST_FILTERED_KEYS", most_keys)
    df = spark.range(1000).selectExpr("id AS line_id", "nullif(id div 2, 0) AS key")
    lookup_df = spark.range(30).selectExpr(
        "nullif(id, 0) AS key", "id AS found", "2 AS lines"
    )
    joined_df = join_sparse_lookup(df, lookup_df, ["key"], weight="lines")
    assert get_column_values(joined_df, "found") == [
        n // 2 if n < 60 else None for n in range(1000)
    ]


def test_only_files_exceeding_rows_per_task_use_large_group_strategy(spark, configure):
    configure(ROWS_PER_TASK[0], 10)
    df = spark.range(30).selectExpr(
        "if(id < 11, 'large', string(id % 2)) AS source_file"
    )
    files = describe_files(df)
    tagged_df = files.run(
        lambda split_df, strategy: split_df.withColumn(
            "way", lit(type(strategy).__name__)
        ),
        df,
    )
    strategies_df = tagged_df.select("source_file", "way")
    assert dict(strategies_df.collect()) == {
        "large": "LargeGroups",
        "0": "SmallGroups",
        "1": "SmallGroups",
    }


def test_small_files_are_cleaned_with_one_shuffle_and_one_python_udf_step(
    spark, odd_dir, plan_of
):
    plan = plan_of(text_rows.clean_each_file(spark, odd_dir))
    assert (
        plan.count(") Exchange"),
        plan.count(") ArrowEvalPython"),
        plan.count("till_rows.parquet"),
    ) == (1, 1, 1)


def test_small_file_join_reuses_shuffle_when_broadcast_is_disabled(
    spark, odd_dir, plan_of, configure
):
    configure(BROADCAST_BYTES[0], -1)
    assert full_row_shuffles(plan_of(text_rows.clean_each_file(spark, odd_dir))) == 1


def test_large_files_are_cleaned_with_three_full_row_shuffles(
    spark, odd_dir, plan_of, configure, monkeypatch
):
    configure(BROADCAST_BYTES[0], -1)
    configure(ROWS_PER_TASK[0], 300)
    write_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        write_plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    cleaned_df = text_rows.clean_each_file(spark, odd_dir)
    assert sum(map(full_row_shuffles, write_plans)) == 3
    assert (
        full_row_shuffles(plan_of(cleaned_df)) == 1
    ), "only the ordinary files are left to shuffle"


def test_column_pruning_filter_pushdown_and_aggregation_precede_window(
    spark, odd_dir, plan_of
):
    plan = plan_of(demand.zscore_anomalies(spark, odd_dir))
    assert (
        "struct<category:string,quantity:double,total_spent:double,transaction_date:timestamp_ntz>"
        in plan
    )
    assert plan.index("partial_sum") < plan.index(") Exchange") < plan.index(") Window")
    assert "SinglePartition" not in plan
    assert re.search(
        r"PushedFilters: .*IsNotNull\(category\).*GreaterThanOrEqual\(quantity,0", plan
    )


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path, monkeypatch
):
    assert scratch.shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "foreign").touch()
    with scratch.scope(spark):
        assert scratch.materialize(spark.range(3), "numbers").count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(TillcastError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
