"""Check URL filtering against hand-computed cases, a brute-force rule scan and the reference SQL."""

import random
from collections import Counter

from pollbook.llm.queries import URL_RULES, url_verdicts
from pollbook.llm.statements import URL_VERDICTS_SQL
from pollbook.llm.url_filter import judge_urls, create_rules_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_multiset,
    uses_python_workers,
    run_duckdb_query,
    with_conflicting_columns,
)


def pages(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame([(None, url) for url in urls], "page_id long, url string")
    )


def test_parses_edge_case_urls_and_matches_rules(spark):
    long_host = "a." * 20_000 + "com"
    long_path = "/de/" + "x/" * 50_000
    # These URLs are synthetic.
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "http://WWW.Example.ORG/es/1?q#f",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://É.net?to=http://a.com/de/", "É.net", "", None, "allow"),
        ("://com/de/\nx", "com", "/de/\nx", "com/de/", "block"),
        (f"http://{long_host}{long_path}", long_host, long_path, "com/de/", "block"),
    ]
    verdicts_df = judge_urls(
        pages(spark, [case[0] for case in cases]), create_rules_df(spark, URL_RULES)
    )
    assert collect_multiset(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(cases)
    assert verdicts_df.first()["a.b"] == "extra"


def test_matches_brute_force_scan_with_hash_prefix_collisions_and_tied_rules(spark):
    rng = random.Random(0)

    def random_url_parts():
        host = ".".join(rng.choices("abcd", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [(rng.choice(["allow", "block"]), *random_url_parts()) for _ in range(600)]
    url_parts = [random_url_parts() for _ in range(500)]

    def reference_verdict(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        return (
            (host, path, best_rule[1] + best_rule[2], best_rule[0])
            if best_rule
            else (host, path, None, "block")
        )

    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")
    verdicts_df = judge_urls(
        pages(spark, [f"x://{host}{path}" for host, path in url_parts]),
        rules_df,
        "block",
        prefix_bytes=1,
    )
    assert collect_multiset(verdicts_df, "host", "path", "rule", "verdict") == Counter(
        reference_verdict(*parts) for parts in url_parts
    )


def test_handles_incomplete_rules(spark):
    rules = [
        ("block", "NET", None),
        ("block", None, "/"),
        (None, "com", "/"),
        ("block", "co", "m/"),
    ]
    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")
    verdicts_df = judge_urls(pages(spark, ["x://a.net", "x://a.com/", None]), rules_df)
    assert collect_multiset(verdicts_df, "rule", "verdict") == {
        ("net", "block"): 1,
        (None, "allow"): 2,
    }


def test_handles_empty_pages_and_empty_rules(spark):
    assert judge_urls(pages(spark, []), create_rules_df(spark, URL_RULES)).isEmpty()
    assert collect_multiset(
        judge_urls(pages(spark, ["x://a/"]), create_rules_df(spark, [])), "verdict"
    ) == {("allow",): 1}


def test_query_matches_reference_sql(spark, sample):
    verdicts_df = url_verdicts(spark, sample(0.1))
    assert not uses_python_workers(verdicts_df)
    assert_same_rows(
        verdicts_df, run_duckdb_query(sample(0.1), "pages", URL_VERDICTS_SQL)
    )
