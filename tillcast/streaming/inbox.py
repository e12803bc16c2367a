"""Clean sales files incrementally as they arrive in the drop folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tillcast.operators.headers import Aliases
from tillcast.operators.records import (
    ROW_TO_RECORD_COLUMNS,
    Inbox,
    MappedInbox,
    is_sales_file,
)
from tillcast.plans.cleaning import SALES
from tillcast.plans.file_cleaning import FileCleaningResult, build_exclusion_reports
from tillcast.sources import scratch
from tillcast.sources.chunks import scanned_file_name
from tillcast.sources.files import qualify_path
from tillcast.sources.inbox import list_folder, read_folder
from tillcast.sources.store import Draft, Snapshot, Store
from tillcast.streaming.landing import NO_AGE_LIMIT
from tillcast.streaming.runner import publish_batches

HIDDEN_FILES = "hidden_files"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def append_cleaned(draft: Draft, inbox: Inbox, aliases: Aliases) -> None:
    """Clean each file independently, appending its lines to ``sales`` and its exclusions to the report tables."""
    mapped_inbox = MappedInbox(inbox, aliases)
    result = FileCleaningResult.of_intake(mapped_inbox).stored()
    draft.append_all(
        {SALES: result.lines().withColumnsRenamed(ROW_TO_RECORD_COLUMNS)}
        | build_exclusion_reports(mapped_inbox, result)
    )


def _append_hidden_files(folder: str, store: Store, aliases: Aliases) -> Snapshot:
    """Ingest new files prefixed with ``_`` or ``.``. Spark's file source skips them, so they are tracked in a table."""
    hidden = list_folder(store.spark, folder).filter(
        is_sales_file("file_name") & col("file_name").rlike("^[._]")
    )
    unprocessed = hidden.join(
        store.current().read_or_empty(HIDDEN_FILES, hidden), "file_name", "left_anti"
    )
    if unprocessed.isEmpty():
        return store.current()
    with scratch.scope(store.spark), store.draft() as draft:
        append_cleaned(
            draft, read_folder(store.spark, folder, only=unprocessed), aliases
        )
        draft.append(HIDDEN_FILES, unprocessed)
        return draft.commit()


def clean_arriving_files(
    folder: str, store: Store, aliases: Aliases, files_per_batch: int = 10_000
) -> Snapshot:
    """Clean each file in ``folder`` exactly once, oldest first. Files must be fully written before being moved in.

    The stream carries only file metadata. Each micro-batch then reads its files across many tasks, like the batch job.
    """
    reader = (
        store.spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**NO_AGE_LIMIT)
    )
    # Without recursive lookup, partition discovery treats a subdirectory such as year=2023 as the whole table.
    all_files = reader.load(
        folder, maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    listing = all_files.select("path", scanned_file_name(), col("length").alias("size"))
    listing = listing.filter(
        col("path") == concat(lit(f"{qualify_path(store.spark, folder)}/"), "file_name")
    )

    def clean_batch(draft: Draft, new_files: DataFrame) -> None:
        append_cleaned(draft, read_folder(store.spark, folder, only=new_files), aliases)

    publish_batches(listing, store, clean_batch)
    return _append_hidden_files(folder, store, aliases)
