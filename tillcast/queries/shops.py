"""Exports, validation checks and dashboard views over stored and published daily metrics for multiple shops."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.errors import InputError
from tillcast.operators import dashboard, incidents, star, validation
from tillcast.plans import export, incremental
from tillcast.plans.rebuild import Rebuild
from tillcast.plans.refresh import HEALTH, RefreshJob
from tillcast.plans.workspace import Workspace
from tillcast.sources import scratch
from tillcast.sources.store import scratch_store
from tillcast.sources.tables import read_table, resolve_table_path

# Maps each published table to the input table that holds its previous version.
PUBLISHED_INPUTS = {
    star.FACTS: "published_facts",
    star.SCORES: "published_scores",
    star.DATES: "published_dates",
    star.KPIS: "published_kpis",
}


def _load_stage_outputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "shop_forecasts"), read_table(
        spark, data_dir, "shop_flags"
    )


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_fact_table(
        *validation.filter_exportable(*_load_stage_outputs(spark, data_dir))
    )


def _load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts, _ = validation.filter_exportable(*_load_stage_outputs(spark, data_dir))
    return star.with_all_forecasts(forecasts)


def _workspace_with_publication(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace(spark, scratch.new_scratch_path(spark, "shops"))
    with workspace.published.draft() as draft:
        for name, source in PUBLISHED_INPUTS.items():
            draft.adopt(name, resolve_table_path(spark, data_dir, source))
        draft.commit()
    return workspace


def stage_output_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each shop's forecasts and flags are present, have unique keys and match one-to-one."""
    return validation.check_stage_outputs(*_load_stage_outputs(spark, data_dir))


def stage_key_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched or duplicate keys that prevent a one-to-one join of forecasts and flags."""
    return validation.find_key_mismatches(*_load_stage_outputs(spark, data_dir))


def export_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four dashboard tables for shops that pass key validation, and read back the fact table."""
    return (
        export.run_export(
            *_load_stage_outputs(spark, data_dir), scratch_store(spark, "star")
        )
        .read(star.FACTS)
        .select(
            "shop_id",
            *star.KEY_COLUMNS,
            *star.FORECAST_MEASURES,
            "n_transactions",
            *star.FLAG_COLUMNS,
            "seasonal_naive_forecast",
            "production_forecast",
            "production_model",
            *star.ERROR_COLUMNS,
            "forecast_error_pct_prophet",
        )
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and WAPE for each model, per shop and category and per shop overall."""
    return star.build_scorecard(_load_forecasts(spark, data_dir))


def kpi_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, revenue, anomaly rate and forecast error per shop and category."""
    return star.build_kpis(_load_facts(spark, data_dir))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension for each exported shop."""
    return star.build_date_dimension(_load_forecasts(spark, data_dir))


def champion_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model per shop and category, and compare it with the weekly seasonal naive baseline."""
    return dashboard.select_champion_models(_load_forecasts(spark, data_dir))


def anomaly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anomalies flagged by each detector, per category and overall."""
    return dashboard.count_anomalies(read_table(spark, data_dir, "shop_flags"))


def anomaly_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published anomaly with its forecast error and severity rank."""
    return dashboard.build_alert_table(read_table(spark, data_dir, "published_facts"))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group published anomalies on consecutive days into episodes."""
    return incidents.find_anomaly_episodes(
        read_table(spark, data_dir, "published_facts")
    )


def actual_vs_forecast_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and forecast units per category and week across all shops."""
    facts, dates = (
        read_table(spark, data_dir, name)
        for name in ("published_facts", "published_dates")
    )
    return dashboard.weekly_actual_vs_forecast(facts, dates)


def published_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each validation rule in the published tables, per shop."""
    tables = {
        name: read_table(spark, data_dir, source)
        for name, source in PUBLISHED_INPUTS.items()
    }
    return validation.count_rule_violations(tables)


def published_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's status and metrics from a dry run of the refresh."""
    workspace = _workspace_with_publication(spark, data_dir)
    status = RefreshJob(Rebuild(workspace), dry_run=True).run()
    health_snapshot = workspace.health.current()
    if HEALTH not in health_snapshot:
        raise InputError(status["error"])
    return health_snapshot.read(HEALTH)


def refresh_with_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each shop's new tables if valid, otherwise keep its previous ones, and report the live versions."""
    published_store = _workspace_with_publication(spark, data_dir).published
    return export.get_live_versions(
        export.publish_valid_shops(
            *_load_stage_outputs(spark, data_dir), published_store
        )
    )


def upsert_published_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each shop's new daily rows into the published fact table and return the result."""
    store = scratch_store(spark, "facts")
    incremental.store_facts(read_table(spark, data_dir, "published_facts"), store)
    return incremental.read_facts(
        incremental.merge_facts(_load_facts(spark, data_dir), store)
    ).select(
        "shop_id",
        *star.KEY_COLUMNS,
        "actual_units",
        "revenue",
        "production_forecast",
        "production_model",
        "any_anomaly",
        "action",
    )
