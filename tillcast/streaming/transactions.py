"""Streaming deduplication and late-data routing for individual sales lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    datediff,
    desc,
    expr,
    isnull,
    row_number,
    struct,
    when,
)

from tillcast.operators import lateness
from tillcast.operators.dedup import group_by_text, with_trimmed_ids
from tillcast.sources import scratch
from tillcast.sources.store import Draft, Store
from tillcast.streaming.runner import publish_batches

UNIQUE_LINES = "unique_lines"
LATE_SALES = "late_sales"
CATEGORY_PROGRESS = "category_progress"


def pass_first_arrivals(lines: DataFrame, store: Store) -> DataFrame:
    """Deduplicate lines by transaction ID, append them to ``unique_lines``, and return that table.

    Keeps the first line for each ID and all lines without one. ``dropDuplicates`` would keep an arbitrary line within
    a batch, so the state instead holds a line count per ID, with no expiry. An ID is new if and only if all its lines
    so far are in the current batch.
    """
    normalized = with_trimmed_ids(lines.filter("line_id IS NOT NULL"))
    sortable_row = struct(*dict.fromkeys(["arrived_at", "line_id", *lines.columns]))
    counts = (
        normalized.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(count("*").alias("seen"))
    )

    def append_new_lines(draft: Draft, lines_and_counts: DataFrame) -> None:
        per_id = group_by_text(
            lines_and_counts.dropna(subset="transaction_id"), ["transaction_id"]
        ).agg(
            F.min(when(isnull("seen"), sortable_row)).alias("first"),
            expr("max(seen) = count(line_id) AS is_new"),
        )
        without_id = lines_and_counts.filter("transaction_id IS NULL").select(
            *lines.columns
        )
        draft.append(
            UNIQUE_LINES,
            without_id.unionByName(per_id.filter("is_new").select("first.*")),
        )

    combined = normalized.unionByName(counts, allowMissingColumns=True)
    return publish_batches(
        combined, store, append_new_lines, "update", large_state=True
    ).read(UNIQUE_LINES)


def _append_late_arrivals(draft: Draft, sales: DataFrame) -> None:
    new_deliveries = sales.select(*lateness.DELIVERY_KEYS, "date")
    deliveries = new_deliveries.unionByName(
        draft.read_or_empty(CATEGORY_PROGRESS, new_deliveries)
    )
    watermarks = scratch.materialize(
        lateness.compute_delivery_watermarks(deliveries), "progress"
    )
    late_sales = lateness.with_last_date(sales, watermarks).filter(lateness.IS_LATE)
    draft.append(
        LATE_SALES, late_sales.withColumn("days_behind", datediff("last_date", "date"))
    )

    # The date is a running maximum, so two rows per category suffice: the latest delivery, which may be incomplete,
    # and the previous one.
    newest_first = Window.partitionBy("category").orderBy(desc("delivered_on"))
    recent = watermarks.withColumn("age", row_number().over(newest_first)).filter(
        "age <= 2"
    )
    draft.write(
        CATEGORY_PROGRESS,
        recent.selectExpr(*lateness.DELIVERY_KEYS, "greatest(date, last_date) AS date"),
    )


def divert_late_sales(lines: DataFrame, store: Store) -> DataFrame:
    """Append sales for days their category's models have already processed to ``late_sales``, and return that table.

    Per-category watermarks are kept in a small table joined to each batch, which avoids shuffling all of a category's
    lines to one task.
    """
    return publish_batches(
        lateness.get_delivered_sales(lines), store, _append_late_arrivals
    ).read(LATE_SALES)
