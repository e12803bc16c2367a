"""Read an explicit list of files in a folder as line-aligned byte chunks, stripping any byte order mark.

Spark's built-in readers are used where possible. They skip names that start with ``_`` or ``.``, fail on names with a
colon, and cannot preserve line endings when splitting a CR-only file. Tasks read those files by byte range instead.
"""

import re
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillcast.session import setting
from tillcast.sources import files, workbooks

# Files up to this size are read without splitting. Also used as the byte range size.
WHOLE_FILE_BYTES_CONF = ("spark.tillcast.wholeFileBytes", str(8 * 1024 * 1024))
FILES_PER_SCAN = 10_000
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LOOKAHEAD_BYTES = 64 * 1024
CHUNK_SCHEMA = "file_name string, block bigint, bytes binary"

_UNREADABLE_NAME = re.compile(r"^[._]|:")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_LINE_END = re.compile(rb"\r\n|\n|\r(?=.)", re.DOTALL)


def scanned_file_name() -> Column:
    """Return each row's source ``file_name``, decoded from Spark's URI-encoded file metadata."""
    return expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name")


def _escape_paths(folder: str, listed: Iterable[tuple[str, int]]) -> list[str]:
    return [_GLOB_CHARACTER.sub(r"\\\g<0>", f"{folder}/{name}") for name, _ in listed]


def _scan_whole_files(spark: SparkSession, folder: str, listed: tuple) -> DataFrame:
    files_df = spark.read.load(_escape_paths(folder, listed), "binaryFile")
    strip_bom_sql = f"if(startswith(content, x'{BOM_UTF8.hex()}'), substring(content, {len(BOM_UTF8) + 1}), content)"
    return files_df.select(
        scanned_file_name(), expr("0L AS block"), expr(f"{strip_bom_sql} AS bytes")
    )


def _scan_lines(spark: SparkSession, folder: str, listed: tuple) -> DataFrame:
    return spark.read.text(_escape_paths(folder, listed), lineSep="\n").select(
        scanned_file_name(),
        expr("_metadata.file_block_start AS block"),
        expr("binary(value) || x'0A' AS bytes"),
    )


def _find_line_start(source: pa.NativeFile, offset: int) -> int:
    """Return the offset of the first line starting at or after ``offset``, or the file size if there is none."""
    for start in range(offset - 1, source.size(), LOOKAHEAD_BYTES) if offset else ():
        if match := _LINE_END.search(source.read_at(LOOKAHEAD_BYTES + 1, start)):
            return start + match.end()
    return offset and source.size()


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, length: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(quote(folder, safe="/:@"))
    for batch in batches:
        for name, block in zip(
            batch["file_name"].to_pylist(), batch["block"].to_pylist()
        ):
            with filesystem.open_input_file(f"{path}/{name}") as source:
                if source.read(len(workbooks.SIGNATURE)) == workbooks.SIGNATURE:
                    start, end = 0, 0 if block else source.size()
                else:
                    start, end = _find_line_start(source, block), _find_line_start(
                        source, block + length
                    )
                if start < end:
                    content = source.read_at(end - start, start).removeprefix(
                        b"" if start else BOM_UTF8
                    )
                    yield pa.record_batch(
                        {"file_name": [name], "block": [block], "bytes": [content]}
                    )


def _scan_ranges(spark: SparkSession, folder: str, listed: tuple) -> DataFrame:
    range_size = int(spark.conf.get(*WHOLE_FILE_BYTES_CONF))
    sizes_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*listed))), ["file_name", "size"])
    )
    ranges_df = sizes_df.selectExpr(
        "file_name", f"explode(sequence(0L, size - 1, {range_size}L)) AS block"
    )
    num_ranges = sum(-(-size // range_size) for _, size in listed)
    reader = partial(
        _read_ranges, folder=files.qualify_path(spark, folder), length=range_size
    )
    return ranges_df.repartition(
        min(num_ranges, 4 * spark.sparkContext.defaultParallelism)
    ).mapInArrow(reader, CHUNK_SCHEMA)


def _choose_scanner(
    spark: SparkSession, folder: str, name: str, is_large: bool
) -> tuple[Callable, bool]:
    """Return the scan function for a file and whether it may split the file into multiple blocks."""
    if _UNREADABLE_NAME.search(name):
        return _scan_ranges, is_large
    head = is_large and files.read_head(spark, f"{folder}/{name}", LOOKAHEAD_BYTES)
    if not head or head.startswith(workbooks.SIGNATURE):
        return _scan_whole_files, False
    return _scan_lines if b"\n" in head else _scan_ranges, True


def read_chunks(
    spark: SparkSession, folder: str, listed: Iterable[tuple[str, int]]
) -> tuple[DataFrame, DataFrame | None]:
    """Read files, given as ``(name, size)`` pairs, into two DataFrames of chunks.

    The first holds single-block files. The second holds files that may span multiple blocks, or is ``None`` if there
    are none. A ``block`` is the part of a file read by one task, and its chunks are returned in order.
    """
    size_limit = int(spark.conf.get(*WHOLE_FILE_BYTES_CONF))
    files_by_scanner = defaultdict(list)
    for name, size in listed:
        if size:
            files_by_scanner[
                _choose_scanner(spark, folder, name, size > size_limit)
            ].append((name, size))
    whole_dfs = [spark.createDataFrame([], CHUNK_SCHEMA).limit(0)]
    split_dfs = []
    # Cap listing parallelism; otherwise Spark launches one task per path just to list it.
    with setting(
        spark, LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    ):
        for (scanner, is_split), entries in files_by_scanner.items():
            target_dfs = split_dfs if is_split else whole_dfs
            target_dfs += [
                scanner(spark, folder, batch)
                for batch in batched(entries, FILES_PER_SCAN)
            ]
    return reduce(DataFrame.union, whole_dfs), (
        reduce(DataFrame.union, split_dfs) if split_dfs else None
    )
