"""Export job: build the four dashboard tables from stored forecasts and anomaly flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnotnull

from tillcast.errors import ValidationError
from tillcast.functions.columns import first_matching_condition
from tillcast.operators import validation
from tillcast.operators.star import (
    FACTS,
    STAR_TABLES,
    build_fact_table,
    build_star_tables,
)
from tillcast.schema import shop_key_columns
from tillcast.sources import scratch
from tillcast.sources.store import Draft, Snapshot, Store

REJECTED_SHOPS = "rejected_shops"
SHOP_OUTCOMES = "shop_outcomes"


def read_star(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Read a snapshot's four star schema tables, keyed by name. Raises if a table is missing."""
    return {name: snapshot.read(name) for name in STAR_TABLES}


def _build_validated_facts(
    draft: Draft, forecasts: DataFrame, flags: DataFrame
) -> DataFrame:
    """Validate the inputs and build the fact table.

    Shops that fail are reported and excluded. Without a ``shop_id`` column, a failure raises ``ValidationError``.
    """
    checks = validation.check_stage_outputs(forecasts, flags)
    if shop_key_columns(forecasts):
        draft.write(REJECTED_SHOPS, checks.filter("NOT passed"), "csv")
        return build_fact_table(
            *validation.filter_exportable(forecasts, flags, draft.read(REJECTED_SHOPS))
        )
    check_result = checks.first()
    if not check_result.passed:
        raise ValidationError(
            f"forecasts and flags do not match one to one: {check_result.asDict()}"
        )
    return build_fact_table(forecasts, flags)


def run_export(
    forecasts: DataFrame, flags: DataFrame, store: Store, validate: bool = False
) -> Snapshot:
    """Publish the star schema as CSV. If ``validate`` is set, commit only if the written files pass validation."""
    with scratch.scope(store.spark), store.draft() as draft:
        draft.write_all(
            build_star_tables(
                scratch.materialize(
                    _build_validated_facts(draft, forecasts, flags), "facts"
                )
            ),
            "csv",
        )
        metrics = (
            validation.require_healthy(validation.health(read_star(draft)))
            if validate
            else None
        )
        return draft.commit(metrics=metrics)


def _build_shop_outcomes(
    checks: DataFrame, health_results: DataFrame, live_facts: DataFrame
) -> DataFrame:
    shops = checks.join(
        live_facts.select("shop_id").distinct(), "shop_id", "full"
    ).join(health_results, "shop_id", "left")
    export_failure_reason = first_matching_condition(
        {
            "missing_input": expr("coalesce(least(forecast_rows, flag_rows), 0) = 0"),
            "null_keys": expr("null_key_rows > 0"),
            "duplicate_keys": expr("surplus_rows > 0"),
            "unmatched_keys": expr("NOT passed"),
        }
    )
    failure_conditions = {
        "export_failed": isnotnull(export_failure_reason),
        "validation_failed": isnotnull("failed_rule"),
    }
    return shops.select(
        "shop_id",
        first_matching_condition(failure_conditions, "published").alias("outcome"),
        coalesce(export_failure_reason, "failed_rule").alias("reason"),
    )


def publish_valid_shops(
    forecasts: DataFrame, flags: DataFrame, store: Store, file_format: str = "parquet"
) -> Snapshot:
    """Overwrite a shop's rows in all four tables if its new data is valid; other shops keep their existing rows.

    The ``shop_outcomes`` table records each shop's outcome and failure reason.
    """
    with scratch.scope(store.spark), store.draft() as draft:
        checks = scratch.materialize(
            validation.check_stage_outputs(forecasts, flags), "stage-checks"
        )
        new_tables = build_star_tables(
            scratch.materialize(
                build_fact_table(
                    *validation.filter_exportable(forecasts, flags, checks)
                ),
                "facts",
            )
        )
        # Some published versions name the scorecard's scope column score_scope.
        live_tables = {
            name: draft.read_or_empty(name, new_tables[name]).withColumnRenamed(
                "score_scope", "scope"
            )
            for name in new_tables
        }
        draft.write(
            SHOP_OUTCOMES,
            _build_shop_outcomes(
                checks, validation.health(new_tables), live_tables[FACTS]
            ),
            file_format,
        )
        updated_shops = validation.ShopFilter(
            draft.read(SHOP_OUTCOMES).filter("outcome = 'published'")
        )
        merged_tables = {
            name: updated_shops.only(new_tables[name]).unionByName(
                updated_shops.without(live_tables[name]), allowMissingColumns=True
            )
            for name in new_tables
        }
        draft.write_all(merged_tables, file_format)
        return draft.commit()


def get_live_versions(snapshot: Snapshot) -> DataFrame:
    """Return each shop's outcome, live version, fact row count and date range after ``publish_valid_shops``."""
    live_stats = (
        snapshot.read(FACTS)
        .groupBy("shop_id")
        .agg(
            count("*").alias("rows"),
            F.min("date").alias("live_min_date"),
            F.max("date").alias("live_max_date"),
        )
    )
    return (
        snapshot.read(SHOP_OUTCOMES)
        .join(live_stats, "shop_id", "left")
        .selectExpr(
            "shop_id",
            "outcome",
            "CASE WHEN outcome = 'published' THEN 'new' WHEN rows > 0 THEN 'old' ELSE 'none' END AS live_version",
            "coalesce(rows, 0) AS live_rows",
            "live_min_date",
            "live_max_date",
        )
    )
