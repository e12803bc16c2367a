"""Data quality checks that run before exporting and before publishing.

Tables are compared with a union and per-key counts instead of a join, so duplicate keys cannot cause fan-out.
Tables with a ``shop_id`` column get one validation result per shop; other tables get a single result.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, expr

from tillcast.errors import ValidationError
from tillcast.functions.columns import first_matching_condition
from tillcast.operators.lookups import Lookup
from tillcast.operators.star import (
    DATES,
    FACTS,
    FLAG_COLUMNS,
    FORECAST_MEASURES,
    KEY_COLUMNS,
    KPIS,
    SCORES,
)
from tillcast.schema import require_columns, shop_key_columns
from tillcast.settings import BASELINE_MODEL, ONLINE_MODEL, PRODUCTION_MODEL

REQUIRED_FACT_COLUMNS = (
    *KEY_COLUMNS,
    "actual_units",
    "revenue",
    "online_model_forecast",
    "production_forecast",
    "production_model",
    "any_anomaly",
)
# The periodic model can be disabled, so it is optional in the scorecard.
REQUIRED_MODELS = (ONLINE_MODEL, BASELINE_MODEL, PRODUCTION_MODEL)

# Pre-publish validation rules and their failure messages, in reporting order.
RULES = {
    "nonempty": "one of the four tables has no rows",
    "null_keys": "a fact lacks its date or category",
    "duplicate_keys": "there are duplicate facts for a date and category",
    "negative_measures": "a fact has units or revenue below zero",
    "date_coverage": "the date table does not run continuously from the first fact to the last",
    "category_coverage": "facts and KPIs disagree on the categories",
    "required_models": "the scorecard lacks a required model",
}
METRICS = (
    "fact_rows",
    "category_count",
    "min_data_date",
    "max_data_date",
    "anomaly_rows",
)


def _union_all(*tables: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def _sum_if(name: str, amount: str | None = None, condition: str = "true") -> Column:
    return expr(f"coalesce(sum(if({condition}, {amount or name}, 0)), 0) AS {name}")


def _count_rows_per_key(forecasts: DataFrame, flags: DataFrame) -> DataFrame:
    join_keys = [*shop_key_columns(forecasts), *KEY_COLUMNS]
    combined = _union_all(
        forecasts.selectExpr(*join_keys, "true AS is_forecast"),
        flags.selectExpr(*join_keys, "true AS is_flag"),
    )
    return combined.groupBy(*join_keys).agg(
        count("is_forecast").alias("forecast_rows"), count("is_flag").alias("flag_rows")
    )


def find_key_mismatches(forecasts: DataFrame, flags: DataFrame) -> DataFrame:
    """Return the join keys that do not occur exactly once in each table, with the mismatch type in ``problem``."""
    counts = _count_rows_per_key(forecasts, flags).filter(
        "date IS NOT NULL AND category IS NOT NULL"
    )
    mismatch_conditions = {
        "forecast_only": expr("flag_rows = 0"),
        "flag_only": expr("forecast_rows = 0"),
    }
    mismatched = counts.filter("forecast_rows != 1 OR flag_rows != 1")
    return mismatched.withColumn(
        "problem", first_matching_condition(mismatch_conditions, "duplicate")
    )


def check_stage_outputs(forecasts: DataFrame, flags: DataFrame) -> DataFrame:
    """Check that stored forecasts and flags join one-to-one.

    Returns counts of null, duplicate and unmatched keys, with a ``passed`` flag.
    """
    require_columns(forecasts, (*KEY_COLUMNS, *FORECAST_MEASURES), "the forecast table")
    require_columns(
        flags,
        (*shop_key_columns(forecasts), *KEY_COLUMNS, *FLAG_COLUMNS),
        "the flag table",
    )
    counts = _count_rows_per_key(forecasts, flags).withColumn(
        "keyed", expr("date IS NOT NULL AND category IS NOT NULL")
    )
    summary = counts.groupBy(*shop_key_columns(forecasts)).agg(
        _sum_if("forecast_rows"),
        _sum_if("flag_rows"),
        _sum_if("null_key_rows", "forecast_rows + flag_rows", "NOT keyed"),
        _sum_if(
            "surplus_rows",
            "greatest(forecast_rows - 1, 0) + greatest(flag_rows - 1, 0)",
            "keyed",
        ),
        _sum_if("forecast_only_keys", "1", "keyed AND flag_rows = 0"),
        _sum_if("flag_only_keys", "1", "keyed AND forecast_rows = 0"),
    )
    violation_count_sql = (
        "null_key_rows + surplus_rows + forecast_only_keys + flag_only_keys"
    )
    return summary.withColumn(
        "passed",
        expr(f"forecast_rows > 0 AND flag_rows > 0 AND {violation_count_sql} = 0"),
    )


class ShopFilter:
    """Filters tables by a set of shops. Both the set and the tables can be of any size."""

    def __init__(self, shops: DataFrame):
        self._lookup = Lookup(
            shops.selectExpr("shop_id", "true AS listed"), ["shop_id"]
        )

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows whose shop is in the set."""
        return self._lookup.attach_to(df).filter("listed").drop("listed")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows whose shop is not in the set."""
        return self._lookup.attach_to(df).filter("listed IS NULL").drop("listed")


def filter_exportable(
    forecasts: DataFrame, flags: DataFrame, checks: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the forecasts and flags of the shops that pass ``check_stage_outputs``."""
    failed_shops = ShopFilter(
        (check_stage_outputs(forecasts, flags) if checks is None else checks).filter(
            "NOT passed"
        )
    )
    return failed_shops.without(forecasts), failed_shops.without(flags)


def _compute_validation_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per shop with the violation count for each of the ``RULES``, plus the ``METRICS``."""
    facts = require_columns(tables[FACTS], REQUIRED_FACT_COLUMNS, FACTS)
    shop_keys = shop_key_columns(facts)
    for name, column in ((DATES, "date"), (KPIS, "category"), (SCORES, "model")):
        require_columns(tables[name], (*shop_keys, column), name)

    has_key_sql = "date IS NOT NULL AND category IS NOT NULL"
    per_key = facts.groupBy(*shop_keys, *KEY_COLUMNS).agg(
        count("*").alias("fact_rows"),
        expr("count_if(actual_units < 0 OR revenue < 0) AS negative_measures"),
        count_if("any_anomaly").alias("anomaly_rows"),
    )
    count_columns = ("fact_rows", "negative_measures", "anomaly_rows", "kpi_rows")
    with_kpis = _union_all(
        per_key, tables[KPIS].selectExpr(*shop_keys, "category", "1 AS kpi_rows")
    )
    per_category = with_kpis.groupBy(*shop_keys, "category").agg(
        *map(_sum_if, count_columns),
        _sum_if("null_keys", "fact_rows", f"NOT ({has_key_sql})"),
        _sum_if("duplicate_keys", "fact_rows - 1", has_key_sql),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    combined = _union_all(
        per_category,
        tables[DATES].selectExpr(*shop_keys, "date AS listed_date", "1 AS date_rows"),
        tables[SCORES].selectExpr(*shop_keys, "model", "1 AS score_rows"),
    )
    missing_models_sql = " + ".join(
        f"bigint(count_if(model = '{model}') = 0)" for model in REQUIRED_MODELS
    )
    per_shop = combined.groupBy(*shop_keys).agg(
        *map(
            _sum_if,
            (*count_columns, "null_keys", "duplicate_keys", "date_rows", "score_rows"),
        ),
        _sum_if("category_count", "1", "fact_rows > 0"),
        _sum_if("category_coverage", "1", "(fact_rows > 0) != (kpi_rows > 0)"),
        F.min("first_date").alias("min_data_date"),
        F.max("last_date").alias("max_data_date"),
        # The set size is bounded by the number of calendar days, regardless of duplicate rows.
        collect_set("listed_date").alias("listed"),
        expr(f"{missing_models_sql} AS required_models"),
    )
    expected_days_sql = "coalesce(datediff(max_data_date, min_data_date) + 1L, 0)"
    covered_days_sql = (
        "size(filter(listed, day -> day BETWEEN min_data_date AND max_data_date))"
    )
    return per_shop.withColumns(
        {
            "nonempty": expr(
                " + ".join(
                    f"bigint({table}_rows = 0)"
                    for table in ("fact", "date", "kpi", "score")
                )
            ),
            "date_coverage": expr(
                f"{expected_days_sql} + size(listed) - 2 * {covered_days_sql}"
            ),
        }
    )


def count_rule_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``offending`` tables, rows, dates, categories or models for each shop and ``rule``."""
    counts = _compute_validation_summary(tables).unpivot(
        shop_key_columns(tables[FACTS]), list(RULES), "rule", "offending"
    )
    return counts.withColumn("passed", expr("offending = 0"))


def health(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per shop with its ``status``, and either its first ``failed_rule`` or its metrics."""
    failed_rule = first_matching_condition(
        {rule: expr(f"{rule} > 0") for rule in RULES}
    )
    return (
        _compute_validation_summary(tables)
        .withColumn("failed_rule", failed_rule)
        .selectExpr(
            *shop_key_columns(tables[FACTS]),
            "nvl2(failed_rule, 'failed', 'succeeded') AS status",
            "failed_rule",
            *(f"nvl2(failed_rule, NULL, {metric}) AS {metric}" for metric in METRICS),
        )
    )


def require_healthy(health_results: DataFrame) -> dict:
    """Return the ``health`` metrics aggregated across shops, or raise ``ValidationError`` listing the failed rules."""
    overall = health_results.selectExpr(
        "collect_set(failed_rule) AS broken",
        "sum(fact_rows) AS fact_rows",
        "sum(category_count) AS category_count",
        "min(min_data_date) AS min_data_date",
        "max(max_data_date) AS max_data_date",
        "sum(anomaly_rows) AS anomaly_rows",
    ).first()
    if overall.broken or not overall.fact_rows:
        raise ValidationError(
            "; ".join(
                f"{rule}: {RULES[rule]}"
                for rule in sorted(overall.broken or ["nonempty"])
            )
        )
    return {metric: overall[metric] for metric in METRICS}
