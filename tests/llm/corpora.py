"""Helpers for building synthetic test documents."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  TWO\tthree\x0bfour\x0cfive\r\nsix ",
    "É é İ ß 😀 a\u00a0b\u2028c \x00\x1f\x85",
    "x" * 5000,
    "la " * 200,
    "la " * 200,
]
# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMNS = (
    "n_words",
    "spans",
    "Score",
    "row",
    "id",
    "variant",
    "entries",
    "fingerprint",
    "digest",
    "key",
    "host",
    "copies",
    "section",
    "label",
    "node",
    "offset",
    "item_ids",
    "a.b",
)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, coalesced to at most two partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns whose names collide with operator columns."""
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign ids to ``texts`` and ``EDGE_CASE_TEXTS``, then append a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    return [*rows, rows[0], (1, texts[2]), (None, texts[0])]


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
