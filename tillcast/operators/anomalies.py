"""Z-score and isolation forest anomaly detection for daily series. Each day is scored against earlier days only."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, coalesce, expr, lit, stddev_samp

from tillcast.functions.numbers import EXACT_DECIMALS, round_half_even
from tillcast.models import forest
from tillcast.operators.demand import category_day_window
from tillcast.operators.refits import RefitCalendar
from tillcast.session import get_shuffle_partitions
from tillcast.settings import Z_THRESHOLD, Z_MIN_DAYS

# Anomaly labels that dashboards depend on.
SPIKE = "demand_spike_zscore"
SLUMP = "low_demand_zscore"
ISOLATED = "multivariate_isolation_forest"


def with_z_score_flags(days: DataFrame) -> DataFrame:
    """Replace ``past_mean`` and ``past_stddev`` with the derived ``z_score``, ``z_score_flag`` and ``anomaly_type``."""
    # Sums for identical days can differ by floating-point error, which must not count as variance.
    has_variance = "past_stddev > 1e-14 * past_mean"
    z_score = expr(
        f"if(day_index >= {Z_MIN_DAYS} AND {has_variance}, (units_sold - past_mean) / past_stddev, NULL)"
    )
    scored_df = days.withColumns(
        {
            "z_score": round_half_even(z_score, 2),
            "z_score_flag": coalesce(
                bround(F.abs(z_score), EXACT_DECIMALS) > Z_THRESHOLD, lit(False)
            ),
        }
    )
    label = expr(
        f"CASE WHEN NOT z_score_flag THEN '' WHEN z_score < 0 THEN '{SLUMP}' ELSE '{SPIKE}' END"
    )
    return scored_df.withColumn("anomaly_type", label).drop("past_mean", "past_stddev")


def with_z_scores(series_df: DataFrame) -> DataFrame:
    """Score each day against the mean and standard deviation of all earlier days in its category."""
    past_window = category_day_window().rowsBetween(Window.unboundedPreceding, -1)
    stats = {
        "past_mean": avg("units_sold").over(past_window),
        "past_stddev": stddev_samp("units_sold").over(past_window),
    }
    return with_z_score_flags(series_df.withColumns(stats))


def _fit_and_score(days: pa.Table) -> pa.Table:
    days = days.sort_by("day_index")
    points = np.column_stack([days[name].to_numpy() for name in forest.FEATURES])
    n_train = int(np.sum(days["date"].to_numpy() <= days["fit_date"].to_numpy()))
    model = forest.fit(points[:n_train], days["day_index"][n_train - 1].as_py())
    scores = forest.score(model, points[n_train:])
    return pa.table(
        {
            "date": days["date"][n_train:],
            "category": days["category"][n_train:],
            "anomaly_score": scores,
            "threshold": np.full(len(scores), model.threshold),
        }
    )


def compute_forest_scores(series_df: DataFrame, calendar: RefitCalendar) -> DataFrame:
    """Return the ``anomaly_score`` and ``threshold`` for every day that has a fitted model.

    Each group holds one training window and the days its model scores, so a long history is spread across many tasks.
    """
    training_df = calendar.training_windows(series_df).filter(
        "fit_date < date + (last_index - day_index)"
    )
    scoring_df = series_df.withColumn("fit_date", calendar.serving_fit_date()).dropna(
        subset="fit_date"
    )
    combined_df = training_df.unionByName(scoring_df).select(
        "date", "category", "day_index", *forest.FEATURES, "fit_date"
    )
    partitioned_df = combined_df.repartition(
        get_shuffle_partitions(series_df.sparkSession), *calendar.fit_keys
    )
    schema = "date date, category string, anomaly_score double, threshold double"
    return partitioned_df.groupBy(*calendar.fit_keys).applyInArrow(
        _fit_and_score, schema
    )


def with_forest_flags(days: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Join the isolation forest scores and set ``isolation_forest_flag`` where they exceed the threshold."""
    scored_df = days.join(scores_df, ["date", "category"], "left")
    return scored_df.withColumn(
        "isolation_forest_flag", expr("coalesce(anomaly_score > threshold, false)")
    )


def combine_flags(days: DataFrame) -> DataFrame:
    """Add ``any_anomaly`` and append the isolation forest label to the z-score ``anomaly_type``."""
    labels = f"nullif(anomaly_type, ''), if(isolation_forest_flag, '{ISOLATED}', NULL)"
    return days.withColumns(
        {
            "any_anomaly": expr("z_score_flag OR isolation_forest_flag"),
            "anomaly_type": expr(f"concat_ws(';', {labels})"),
        }
    )
