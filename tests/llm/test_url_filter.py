"""Tests for URL rules, using hand-written cases and a brute-force reference. All URLs are fake."""

import random

from pyspark.sql.functions import lit

from kerbledger.llm import queries
from kerbledger.llm.url_filter import RULE_COLUMNS, apply_url_rules
from tests.llm.support import assert_query_matches_sql
from tests.support import (
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    disable_broadcast_joins,
)

PAGE_SCHEMA = {"page_id": "bigint", "url": "string"}


def run_url_filter(spark, urls, rules, **options):
    pages_df = make_df(spark, PAGE_SCHEMA, list(enumerate(urls)))
    result_df = apply_url_rules(
        pages_df, make_df(spark, RULE_COLUMNS, rules), **options
    )
    return [row[2:] for row in collect_sorted_rows(result_df)]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "https://example.com/de#/": ("example.com", "/de", None, "allow"),
        "://net/a://b": ("net", "/a://b", "net/", "block"),
        "http://É.planet/": ("É.planet", "/", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"x://{'a.' * 9999}org/fr/{'b/' * 9999}": (
            f"{'a.' * 9999}org",
            f"/fr/{'b/' * 9999}",
            "org/fr/",
            "allow",
        ),
    }
    assert run_url_filter(spark, cases, queries.URL_RULES) == list(cases.values())


def test_breaks_ties_and_ignores_invalid_rules(spark):
    rules = [
        ("block", "b", "/xy"),
        ("allow", "A.b", "/"),
        *[("allow", "c", None), ("block", "c", "")] * 2,
        *[("allow", None, "/"), ("allow", "", ""), (None, "d", ""), ("maybe", "d", "")],
        ("allow", "d", "e"),
    ]
    urls = ["x://a.b/xy", "x://c", "x://d/", "x://de", None]
    assert [row[2:] for row in run_url_filter(spark, urls, rules, default="block")] == [
        ("a.b/", "allow"),
        ("c", "block"),
        *[(None, "block")] * 3,
    ]


def test_full_digests_resolve_hash_prefix_collisions(spark):
    rng = random.Random(3)

    def generate_host_path(label_count_range, path_length_range):
        host = ".".join(rng.choices("abcd", k=rng.randint(*label_count_range)))
        return host, "/" + "".join(
            rng.choices("xy/", k=rng.randint(*path_length_range))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path((2, 3), (1, 4)))
        for _ in range(300)
    ]
    host_paths = [generate_host_path((1, 4), (0, 6)) for _ in range(600)]

    def match_brute_force(host, path):
        matches = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return host, path, *max(matches, default=(0, 0, None, "allow"))[2:]

    with disable_broadcast_joins(spark):
        actual = run_url_filter(
            spark,
            [f"x://{host}{path}" for host, path in host_paths],
            rules,
            prefix_bytes=1,
        )
    assert actual == [match_brute_force(*host_path) for host_path in host_paths]


def test_preserves_duplicates_and_extra_columns_without_python_udfs(spark):
    pages_df = make_df(spark, PAGE_SCHEMA, [(None, "x://a.net/")] * 2)
    pages_df = pages_df.withColumns({name: lit(7) for name in ("count", "HOST", "row")})
    result_df = apply_url_rules(
        pages_df, make_df(spark, RULE_COLUMNS, queries.URL_RULES)
    )
    assert (
        collect_sorted_rows(result_df)
        == [(None, "x://a.net/", 7, "a.net", 7, "/", "net/", "block")] * 2
    )
    assert "Python" not in get_executed_plan(result_df)


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], queries.URL_RULES) == []
    assert run_url_filter(spark, ["x://a.net/"], []) == [("a.net", "/", None, "allow")]


def test_query_matches_reference_sql(spark, data_root):
    assert_query_matches_sql(spark, queries.url_verdicts, f"{data_root}/sf0.1", "pages")
