import random
import re

import duckdb

from stockwright.llm import queries, queries_sql
from stockwright.llm.urls import filter_urls, build_rule_index, build_rule_table
from tests.llm.support import collect_row_counts
from tests.support import assert_same_rows, collect_rows


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_longest_site_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/x?q=/a#b": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/x": ("example.net", "/EN/x", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "https://casino.example.com/en/": ("casino.example.com", "/en/", None, "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://É.org?u=http://net/": ("É.org", "", None, "allow"),
        "://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
        "http://a.com/x.net/"
        + "y" * 500_000: ("a.com", "/x.net/" + "y" * 500_000, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = filter_urls(
        create_urls_df(spark, [*cases, *cases]),
        build_rule_table(spark, queries.SITE_RULES, {"^casino^": "block"}),
    )
    assert collect_row_counts(result, "url", "host", "path", "rule", "verdict") == {
        (url, *expected): 2 for url, expected in cases.items()
    }


def matches_pattern(pattern, url):
    start_anchor, body, end_anchor = re.fullmatch(
        r"(\|{0,2})(.*?)(\|?)", pattern.lower()
    ).groups()
    metachar_regexes = {"*": ".*", "^": "(?!(?<=[a-z0-9])[a-z0-9])"}
    regex = re.compile(
        "".join(metachar_regexes.get(char, re.escape(char)) for char in body)
        + (end_anchor and r"\Z")
    )
    host_match = re.search("://([^/?#]*)", url)
    label_starts = [
        host_match.start(1),
        *(
            position + 1
            for position in range(*host_match.span(1))
            if url[position] == "."
        ),
    ]
    return any(
        regex.match(url.lower(), position)
        for position in {"": range(len(url) + 1), "|": [0], "||": label_starts}[
            start_anchor
        ]
    )


def test_indexed_pattern_lookup_matches_brute_force(spark):
    rng = random.Random(1)
    parts = ["ad", "Ads", "x", "7", ".", ".", "/", "-", "?", "(", "\\"]
    urls = list(
        {
            "http://" + "".join(rng.choices(parts, k=rng.randint(1, 9)))
            for _ in range(400)
        }
    )
    patterns = {}
    for _ in range(300):
        prefix = rng.choice(["", "", "|http", "||"])
        body = "".join(rng.choices([*parts, "*", "^", "^"], k=rng.randint(2, 5)))
        patterns[prefix + body + rng.choice(["", "", "|"])] = rng.choice(
            ["allow", "block"]
        )
    expected = {}
    for url in urls:
        matches = [
            (len(pattern), action, pattern)
            for pattern, action in patterns.items()
            if matches_pattern(pattern, url)
        ]
        expected[(url, *max(matches, default=(0, "allow", None))[1:])] = 1
    assert (
        collect_row_counts(
            filter_urls(
                create_urls_df(spark, urls), build_rule_table(spark, {}, patterns)
            ),
            "url",
            "verdict",
            "pattern",
        )
        == expected
    )


def test_rules_are_indexed_by_rarest_literal_token(spark):
    tokens = spark.createDataFrame(
        [(token,) for token in ["com"] * 3 + ["example"] * 2 + ["shop"]], "token string"
    )
    rules = build_rule_table(
        spark,
        {"shop.example.com": "block"},
        {"rare.example.com/odd*": "block", "banner": "block"},
    )
    expected = {
        "shop.example.com": "shop",
        "rare.example.com/odd*": "example",
        "banner": "",
    }
    assert (
        dict(build_rule_index(rules, tokens).select("rule", "token").collect())
        == expected
    )


def test_ignores_invalid_rules_and_prefers_block_on_tie(spark):
    rows = [
        ("site", "a.com", "allow"),
        ("site", "a.com", "block"),
        ("site", None, "block"),
        ("pattern", "", "block"),
    ]
    rules = spark.createDataFrame(
        [*rows, (None, "b", "block"), ("pattern", "b", None)],
        "kind string, rule string, action string",
    )
    result = filter_urls(
        create_urls_df(spark, ["x://a.com", "x://b.com/", "x://a.community/"]), rules
    )
    assert [row.url for row in result.filter("verdict = 'block'").collect()] == [
        "x://a.com"
    ]


def test_empty_rule_table_allows_all_urls(spark):
    assert (
        filter_urls(
            create_urls_df(spark, ["http://a.net/"]), build_rule_table(spark, {}, {})
        )
        .first()
        .verdict
        == "allow"
    )


def test_url_filter_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{corpus_dir}/pages.parquet'")
    actual_rows = collect_rows(
        queries.url_filter(spark, corpus_dir), "page_id", "host", "path", "rule"
    )
    assert_same_rows(
        actual_rows, connection.sql(queries_sql.PAGE_SITE_RULES).fetchall()
    )
