"""SQL expression builders shared by the DuckDB reference queries."""

from collections.abc import Iterable

_WHITESPACE_PATTERN = r"[\s\v\x85\pZ]"
_CASED_LETTERS = r"\p{Ll}\p{Lu}\p{Lt}"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def trim_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def trim_to_null(expr: str) -> str:
    """Return SQL that trims whitespace and converts empty strings to null."""
    return f"nullif({trim_whitespace(expr)}, '')"


def to_title_case(expr: str) -> str:
    """Return SQL that title-cases each run of letters. DuckDB's ``lower`` mishandles final sigma and the dot of İ."""
    lowercase_tail = "regexp_replace(lower(replace(run[2:], 'İ', 'i' || chr(775))), 'σ$', if(suffix(run, 'Σ'), 'ς', 'σ'))"
    tokens = f"regexp_extract_all({expr}, '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+')"
    return (
        f"array_to_string([upper(run[1]) || {lowercase_tail} FOR run IN {tokens}], '')"
    )


def finite(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def round_half_even(expr: str, decimals: int) -> str:
    """Return SQL that rounds half to even, detecting ties at nine decimal places."""
    scaled = f"round(({expr}) * 1e{decimals}, {9 - decimals})"
    return f"if({scaled} - floor({scaled}) = 0.5, 2 * round({scaled} / 2), round({scaled})) / 1e{decimals}"


def round_to_integer(expr: str) -> str:
    """Return SQL that rounds to the nearest integer, with exact ties rounded to even."""
    return f"if({expr} - floor({expr}) = 0.5, 2 * round({expr} / 2), round({expr}))"


def clip_to_fences(expr: str, q1: str, q3: str) -> str:
    """Return SQL that clips values to the Tukey fences (1.5 * IQR), unless the IQR is effectively zero."""
    lower_bound = f"{q1} - 1.5 * ({q3} - {q1})"
    upper_bound = f"{q3} + 1.5 * ({q3} - {q1})"
    return f"if({expr} IS NOT NULL AND {q3} - {q1} > 1e-9, least(greatest({expr}, {lower_bound}), {upper_bound}), {expr})"


def winsorize(expr: str) -> str:
    """Return SQL that clips outliers to Tukey fences computed per source file and category."""
    q1, q3 = (
        f"quantile_cont({expr}, {quantile}) OVER (PARTITION BY source_file, category)"
        for quantile in (0.25, 0.75)
    )
    return clip_to_fences(expr, q1, q3)
