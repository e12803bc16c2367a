"""Allow or block URLs using any number of host and path rules. No Python runs on executors.

With its labels reversed, a host is a prefix of its subdomains: ``org.example.`` is a prefix of ``org.example.www.``.
The first prefix sweep finds the most specific host with rules for each URL. Each such host inherits the rules of its
parent domains, so a second sweep over host and path leaves exactly the matching rules on the stack.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    reverse,
    split,
    translate,
)

from tillcast.llm.frames import checkpoint_and_clean_shuffles
from tillcast.llm.prefix_sweep import with_matching_prefixes

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _lowercase_host(host_col: Column) -> Column:
    return translate(host_col, ascii_uppercase, ascii_lowercase)


def _reverse_host(host_col: str) -> Column:
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _prepare_host_rules(rules_df: DataFrame) -> DataFrame:
    """Deduplicate the valid rules and add an ``entry`` struct that sorts by precedence."""
    valid_df = rules_df.filter(
        col("verdict").isin(ALLOW, BLOCK) & ~col("host").contains("/")
    )
    deduped_df = valid_df.groupBy(
        _lowercase_host(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    ).agg(F.max("verdict").alias("verdict"))
    entry_expr = "struct(length(host || path) AS size, length(host) AS host_size, host || path AS rule, verdict)"
    return deduped_df.select(
        _reverse_host("host").alias("site"), "path", expr(entry_expr).alias("entry")
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default_verdict: str = ALLOW,
    range_size: int = 100_000,
) -> DataFrame:
    """Return each row's ``page_id``, the ``host`` and ``path`` of its ``url``, the applied ``rule`` and ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule takes precedence; ties go to the longer host, then to block. If no rule matches, ``rule`` is null
    and the verdict is ``default_verdict``. Hosts are lowercased (ASCII only) and otherwise unchanged, port included.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows are preserved. A null rule path is
    treated as empty; rules without a host, or with a verdict other than allow or block, are ignored. ``range_size`` is
    the number of rules swept per task, and does not affect the result.
    """
    host_rules_df = checkpoint_and_clean_shuffles(
        _prepare_host_rules(rules_df), "rules"
    )
    sites_df = host_rules_df.selectExpr("site AS prefix", "site AS entry").distinct()
    ancestors_df = with_matching_prefixes(
        sites_df.selectExpr("prefix AS heir"),
        col("heir"),
        F.hash("heir"),
        sites_df,
        range_size,
    )
    inherited_df = ancestors_df.select("heir", explode("stack").alias("site")).join(
        host_rules_df, "site"
    )
    path_rules_df = checkpoint_and_clean_shuffles(
        inherited_df.selectExpr("heir || '/' || path AS prefix", "entry"), "inherited"
    )

    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls_df = pages_df.select(
        "page_id", _lowercase_host(host).alias("host"), path.alias("path")
    )
    salt = F.hash(*urls_df.columns)
    host_matches_df = with_matching_prefixes(
        urls_df, _reverse_host("host"), salt, sites_df, range_size
    )
    host_matches_df = host_matches_df.selectExpr(
        *urls_df.columns, "try_element_at(stack, -1) AS site"
    )
    rule_matches_df = with_matching_prefixes(
        host_matches_df, expr("site || '/' || path"), salt, path_rules_df, range_size
    )
    best_match = array_max("stack")
    verdict = coalesce(best_match["verdict"], lit(default_verdict))
    return rule_matches_df.select(
        *urls_df.columns, best_match["rule"].alias("rule"), verdict.alias("verdict")
    )
