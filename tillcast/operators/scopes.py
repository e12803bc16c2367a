"""Helpers for reports with one row per group plus an overall rollup row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

OVERALL_SCOPE = "overall"
ALL_LABEL = "ALL"


def with_overall_scope(
    df: DataFrame, column: str = "category", scope: str = "category"
) -> DataFrame:
    """Emit each row twice: once with its original ``column`` value and once with ``ALL``.

    The ``scope`` column distinguishes the rollup from a group that is actually named ``ALL``.
    """
    scoped = df.withColumn("scope", explode(lit([scope, OVERALL_SCOPE])))
    return scoped.withColumn(
        column, expr(f"if(scope = '{OVERALL_SCOPE}', '{ALL_LABEL}', {column})")
    )
