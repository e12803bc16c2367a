"""Header name normalization and fuzzy matching against known spellings."""

from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from tillcast.functions.columns import ColumnOrName, make_distinct_text_udf


def normal_name(name: ColumnOrName) -> Column:
    """Normalize a name to snake_case, so that ``Order-ID``, ``orderID`` and ``Order Id`` compare equal."""
    words = regexp_replace(coalesce(name, lit("")), "([a-z0-9])([A-Z])", "$1 $2")
    return array_join(regexp_extract_all(lower(words), lit("[a-z0-9]+"), 0), "_")


def _find_best_match(spellings: Sequence[str], name: str) -> tuple[float, str] | None:
    matcher = SequenceMatcher(b=name, autojunk=False)
    best_match = None
    for spelling in spellings:
        matcher.set_seq1(spelling)
        # quick_ratio is a cheap upper bound on ratio, so pruning with it never drops the best match.
        if best_match is None or matcher.quick_ratio() >= best_match[0]:
            candidate = (matcher.ratio(), spelling)
            best_match = max(best_match or candidate, candidate)
    return best_match


def find_closest_spelling(name: ColumnOrName, spellings: Sequence[str]) -> Column:
    """Return the best Ratcliff-Obershelp match as a struct of ``similarity`` and ``spelling``.

    Ties go to the lexicographically greatest spelling. This uses a UDF because Spark has no built-in equivalent,
    and edit distance ranks candidates differently.
    """
    return_type = pa.struct([("similarity", pa.float64()), ("spelling", pa.string())])
    return make_distinct_text_udf(partial(_find_best_match, spellings), return_type)(
        name
    )
