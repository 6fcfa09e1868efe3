"""Compare URL rule matching with a brute-force reference implementation, using synthetic URLs."""

from __future__ import annotations

import random
import re

from sheetmart.llm.url_rules import apply_url_rules
from tests.comparing import assert_same_rows
from tests.llm.corpus import lower, table, with_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"


def apply_reference_rules(url: str | None, rules: list[tuple]) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_matches_reference_for_overlapping_rules_and_edge_case_urls(spark):
    rng = random.Random(1)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "".join(
            rng.choices(["/a", "/b", "/", "/\U0010ffff"], k=rng.randint(0, 3))
        )

    rules = [
        (random_host(), random_path() or "/", rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [
        f"http://{random_host()}{random_path()}{rng.choice(['', '?/a', '#/b'])}"
        for _ in range(1500)
    ]
    urls += [f"https://A.B{random_path()}/{n}" for n in range(700)] + [
        "http://a/a"
    ] * 99
    urls += [
        None,
        "",
        "a/a",
        "://",
        "x://a?y://b/",
        "http://a:80/",
        "http://a./",
        "http://.a/\n",
    ]
    urls += ["http://É/", "http://" + "a." * 9999 + "b" + "/a" * 50_000]
    pages = table(
        spark, "pages", [(n % 900 or None, url) for n, url in enumerate(urls)]
    )
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("a", "/a/a/a/a", None)]
    rules_df = spark.createDataFrame(
        [*rules, *invalid_rules, ("AB.A", None, "block")], RULE_SCHEMA
    )

    result = apply_url_rules(
        with_conflicting_columns(pages, "Host rule verdict key prefix"), rules_df
    )

    assert result.columns == [
        *pages.columns,
        "key",
        "prefix",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_same_rows(
        result.select("url", "key", "host", "path", "rule", "verdict"),
        [
            (url, "clash", *apply_reference_rules(url, [*rules, ("ab.a", "", "block")]))
            for url in urls
        ],
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_empty_rules_use_default_verdict_and_empty_pages_return_no_rows(spark):
    empty_rules_df, rules_df = (
        spark.createDataFrame(r, RULE_SCHEMA) for r in ([], [("a", "/", "block")])
    )
    result = apply_url_rules(
        table(spark, "pages", [(1, "http://a/")]), empty_rules_df, default="block"
    )
    assert_same_rows(result.select("rule", "verdict"), [(None, "block")])
    assert apply_url_rules(table(spark, "pages", []), rules_df).count() == 0
