"""Test the indexed URL filter against brute-force rule matching. All URLs are synthetic."""

import random
import re
from fnmatch import fnmatchcase

import pytest

from lintel.llm import queries, queries_sql
from lintel.llm.url_filter import find_candidate_rules, apply_url_rules
from tests.llm.corpus import (
    assert_columns_unchanged,
    connect_corpus_db,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

RULES_SCHEMA = "pattern string, action string"


def matches_pattern(pattern, host, path):
    rule_host, slash, rule_path = pattern.removesuffix("$").partition("/")
    host_globs = [rule_host.lower(), f"*.{rule_host.lower()}"] if rule_host else ["*"]
    path_glob = slash + rule_path + ("" if pattern.endswith("$") else "*")
    return any(fnmatchcase(host, glob) for glob in host_globs) and fnmatchcase(
        path, path_glob
    )


def reference_url_decision(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        rule for rule in rules if matches_pattern(rule[0], host.lower(), path)
    ]
    ranked = sorted(
        matching_rules, key=lambda rule: (-len(rule[0]), rule[1] == "allow", rule[0])
    )
    return url, host.lower(), path, *(ranked[0] if ranked else (None, "allow"))


def test_edge_case_urls_get_expected_verdicts(spark):
    long_path = "/fr/" + "a/" * 50_000
    expected = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "block"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "block"),
        ("x://É\n.com/de/\n://org/", "É\n.com", "/de/\n://org/", "com/de/", "block"),
        ("http://a.net/x.com/fr/", "a.net", "/x.com/fr/", None, "block"),
        (f"http://com{long_path}", "com", long_path, "com/fr/", "allow"),
        ("example.org/es/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages = with_conflicting_columns(
        table(spark, "url string", [row[0] for row in expected]),
        "HOST",
        "token",
        "address",
    )
    rules = table(
        spark,
        RULES_SCHEMA,
        [*queries.URL_RULES * 2, (None, "block"), ("", "allow"), ("net", None)],
    )
    actual = apply_url_rules(pages, rules, default="block")
    assert_same_rows(
        actual.select("url", "host", "path", "rule", "verdict").collect(), expected
    )
    assert_columns_unchanged(actual.first(), "token", "address")
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(actual))


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_indexed_filter_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("lintel.operators.lookup.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)

    def sample_parts(options, separator, max_parts):
        return separator.join(rng.choices(options, k=rng.randint(0, max_parts)))

    literals = ["a", "b", "ab", "B", "a-b", "é"]
    wildcards = ["*", "a*", "*b"]
    urls = [
        f"http://{sample_parts(literals, '.', 3)}{rng.choice(['', '/'])}{sample_parts(literals, '/', 3)}"
        for _ in range(600)
    ]
    patterns = [
        sample_parts(literals + wildcards, ".", 2)
        + rng.choice(["", "/" + sample_parts(literals + wildcards, "/", 2)])
        + rng.choice(["", "$"])
        for _ in range(120)
    ]
    rules = [
        (pattern, rng.choice(["allow", "block"])) for pattern in patterns if pattern
    ]
    actual = apply_url_rules(
        table(spark, "url string", urls), table(spark, RULES_SCHEMA, rules)
    )
    assert_same_rows(
        actual.collect(), [reference_url_decision(url, rules) for url in urls]
    )


def test_candidate_rules_are_selected_by_rarest_token(spark):
    addresses = table(
        spark, "address string", [f"s{n}.commonest.org/p{n % 7}/x" for n in range(70)]
    )
    rules = table(
        spark,
        RULES_SCHEMA,
        [(f"s{n}.commonest.org/p{n % 7}/", "block") for n in range(50)],
    )
    candidates = find_candidate_rules(addresses, rules)
    assert collect_sorted_rows(candidates.select("token")) == sorted(
        (f"s{n}",) for n in range(50)
    )


def test_handles_empty_inputs_and_rejects_unknown_actions(spark):
    page = table(spark, "url string", ["http://org/"])
    assert (
        apply_url_rules(
            page.limit(0), table(spark, RULES_SCHEMA, queries.URL_RULES)
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        apply_url_rules(page, table(spark, RULES_SCHEMA, []))
    ) == [("http://org/", "org", "/", None, "allow")]
    with pytest.raises(Exception, match="unknown action"):
        apply_url_rules(page, table(spark, RULES_SCHEMA, [("org", "deny")]))


def test_job_matches_reference_sql(spark, data_dir):
    expected = connect_corpus_db(data_dir).sql(queries_sql.URL_VERDICTS)
    actual = queries.url_verdicts(spark, data_dir)
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall())
