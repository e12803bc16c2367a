"""Test URL classification against brute-force rule matching. All hosts and URLs are synthetic."""

import random
import re

import pytest

from tests.llm.corpora import (
    lowercase_ascii,
    sort_rows,
    table,
    with_conflicting_columns,
)
from tillcast.llm.urls import classify_urls

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "x://A.B",
    "x://a.b?/x",
    "x://a.b#/x",
    "x://a.b:80/x",
    "x://a.b./x",
    "x://.b/x",
    "x://É.b/é\n/x?y://a",
    "x://a.b/" + "x" * 100_000,
    "x://" + "a." * 5000 + "b/x",
    "x://a.b/\U0010ffff",
]


def brute_force_verdicts(pages, rules):
    valid_rules = [
        (lowercase_ascii(host), path or "", verdict)
        for host, path, verdict in rules
        if host and verdict in ("allow", "block")
    ]
    for page_id, url in pages:
        host, path = re.match(
            r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        matches = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in valid_rules
            if f".{lowercase_ascii(host)}".endswith(f".{domain}")
            and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matches, default=("allow", None))
        yield page_id, lowercase_ascii(host), path, rule, verdict


@pytest.mark.parametrize("range_size", [100_000, 7])
def test_nested_rules_match_brute_force_across_range_sizes(spark, range_size):
    rng = random.Random(1)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_chars):
        return "/" + "".join(rng.choices("xé/", k=rng.randint(0, max_chars)))

    rules = [
        (generate_host(3), generate_path(3), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    rules += [
        ("A.b", None, "block"),
        ("b", "/x", "allow"),
        ("b", "/x", "block"),
        (None, "/", "block"),
        ("a", "/", None),
    ]
    pages = list(
        enumerate(
            [f"http://{generate_host(4)}{generate_path(5)}" for _ in range(600)]
            + EDGE_CASE_URLS
            + ["http://a.b/xx"] * 300
        )
    )
    pages += [pages[0], (None, pages[1][1])]
    classified_df = classify_urls(
        with_conflicting_columns(table(spark, pages, PAGES)),
        table(spark, rules, RULES),
        "allow",
        range_size,
    )
    assert sort_rows(classified_df.collect()) == sort_rows(
        brute_force_verdicts(pages, rules)
    )


def test_plan_has_no_python_udf_or_nested_loop_join(spark, capsys):
    classify_urls(
        table(spark, [(1, "x://a/")], PAGES), table(spark, [("a", "/", "block")], RULES)
    ).explain()
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", capsys.readouterr().out
    )


def test_empty_tables(spark):
    empty_rules_df = table(spark, [], RULES)
    assert classify_urls(table(spark, [], PAGES), empty_rules_df).collect() == []
    assert classify_urls(
        table(spark, [(1, "x://a/")], PAGES), empty_rules_df, "block"
    ).collect() == [(1, "a", "/", None, "block")]
