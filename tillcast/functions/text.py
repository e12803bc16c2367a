"""Trimming, title casing and label normalization. Functions take string columns by name."""

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, expr, lit, nullif, rlike

from tillcast.functions.columns import make_distinct_text_udf

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Title-cased placeholders that represent missing values in label columns.
NULL_PLACEHOLDERS = ("", "Nan", "None", "<Na>")

# Canonical gender labels and their variants, lowercased and reduced to a-z.
GENDER_SPELLINGS = {
    "Male": ("m", "male", "man", "men"),
    "Female": ("f", "female", "woman", "women"),
    "Kids": (
        "kid",
        "kids",
        "child",
        "children",
        "boy",
        "boys",
        "girl",
        "girls",
        "boysgirls",
    ),
    "Unisex": ("unisex", "mixed", "menwomen"),
}

# Fast path: trimming by a character list is slow, and most strings start and end with visible ASCII, so can skip it.
_STARTS_WITH_VISIBLE_ASCII_SQL = "{0} >= '!' AND {0} < '~'"
_ENDS_WITH_VISIBLE_ASCII_SQL = (
    "substr(binary({0}), -1) >= x'21' AND substr(binary({0}), -1) < x'7e'"
)


def trim(name: str) -> Column:
    """Strip all Unicode whitespace from both ends; Spark's built-in ``trim`` strips only spaces."""
    already_trimmed = expr(
        f"if({_STARTS_WITH_VISIBLE_ASCII_SQL} AND {_ENDS_WITH_VISIBLE_ASCII_SQL}, {{0}}, NULL)".format(
            name
        )
    )
    return coalesce(already_trimmed, btrim(name, lit(WHITE_SPACE)))


def trim_to_null(name: str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(trim(name), lit(""))


def is_blank(name: str) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    fast_path = expr(
        f"CASE WHEN {name} IS NULL THEN true WHEN {_STARTS_WITH_VISIBLE_ASCII_SQL.format(name)} THEN false END"
    )
    return coalesce(fast_path, rlike(name, lit(rf"\A[{WHITE_SPACE}]*+\z")))


def _to_title_case(text: str) -> str | None:
    title_cased = text.strip(WHITE_SPACE).title()
    return None if title_cased in NULL_PLACEHOLDERS else title_cased


def trim_and_title_case(names: Iterable[str]) -> dict[str, Column]:
    """Trim each column and capitalize every run of letters: ``in-store`` becomes ``In-Store``.

    Missing-value placeholders become null. Spark's ``initcap`` treats only spaces as word boundaries, and a regex
    workaround takes five times as long.
    """
    title_case_udf = make_distinct_text_udf(_to_title_case, pa.string())
    return {name: title_case_udf(name) for name in names}


def normalize_gender(name: str) -> Column:
    """Map known spellings to Male, Female, Kids or Unisex, leaving other labels unchanged."""
    lookup = {
        spelling: gender
        for gender, spellings in GENDER_SPELLINGS.items()
        for spelling in spellings
    }
    return make_distinct_text_udf(
        lambda text: lookup.get(re.sub("[^a-z]+", "", text.lower()), text), pa.string()
    )(name)


def normalize_channel(name: str) -> Column:
    """Title-case ASCII words and join with spaces: ``on-line__shop`` -> ``On Line Shop``, ``b2b`` -> ``B2B``."""
    word_regex = re.compile("[A-Za-z0-9]+")
    return make_distinct_text_udf(
        lambda text: " ".join(word_regex.findall(text)).title() or None, pa.string()
    )(name)


def _normalize_country_text(text: str) -> str | None:
    trimmed = text.strip(WHITE_SPACE)
    return (
        trimmed.upper()
        if re.fullmatch("[A-Za-z]{2,3}", trimmed)
        else trimmed.title() or None
    )


def normalize_country(name: str) -> Column:
    """Trim, then uppercase two- or three-letter country codes and title-case names. Blank values become null."""
    return make_distinct_text_udf(_normalize_country_text, pa.string())(name)
