"""Tests that URL rules give the same verdicts with the digest index and with joins."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from sortyard.llm.url_filter import RULE_SCHEMA, DigestIndex, apply_url_rules
from tests.llm.corpora import to_multiset, add_conflicting_columns

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("Example.COM", "/de/", "block"),
    ("example.com", "/de/", "allow"),
    ("a.org", "/x", "allow"),
    ("org", "/xyz", "block"),
    ("org", "/xyzü", "block"),
    ("any.io", None, "block"),
    (None, "/", "block"),
    ("", "", "block"),
    ("example.com", "/", "maybe"),
    ("example.com", "/", None),
]
LONG_HOST = "a." * 20_000 + "net"
LONG_PATH = "/b" * 50_000
# Each case is (url, host, path, rule, verdict).
CASES = [
    ("http://example.net/en/1?a#b", "example.net", "/en/1", "example.net/en/", "allow"),
    ("HTTP://WWW.Example.NET/EN/", "www.example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://magnet/", "magnet", "/", None, "allow"),
    (
        "x://É.example.com/de/\n#/",
        "É.example.com",
        "/de/\n",
        "example.com/de/",
        "block",
    ),
    (
        "http://example.com/r/http://a.net/",
        "example.com",
        "/r/http://a.net/",
        None,
        "allow",
    ),
    ("http://a.org/xyz", "a.org", "/xyz", "a.org/x", "allow"),
    ("http://a.org/xyzü!", "a.org", "/xyzü!", "org/xyzü", "block"),
    ("://.any.io", ".any.io", "", "any.io", "block"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/", "block"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_parses_urls_and_applies_matching_rules(either_spark):
    pages = either_spark.createDataFrame([case[:1] for case in CASES], "url string")
    pages = add_conflicting_columns(pages).withColumns(
        dict.fromkeys(["Host", "RULE", "best"], F.lit(0))
    )
    result = apply_url_rules(pages, either_spark.createDataFrame(RULES, RULE_SCHEMA))
    assert len(result.columns) == len(pages.columns) + 2
    actual = result.select(
        "url", "host", "path", "rule", "verdict", "key", "best"
    ).collect()
    assert to_multiset(actual) == to_multiset((*case, "key", 0) for case in CASES)


def test_handles_skewed_hosts_and_urls(either_spark):
    expected = [
        (f"http://example.net/en/{page}", "example.net/en/") for page in range(100)
    ]
    expected += [("http://a.net/", "net/")] * 100
    expected += [(f"http://site{page}.example/", None) for page in range(100)]
    pages = either_spark.createDataFrame([row[:1] for row in expected], "url string")
    result = apply_url_rules(pages, either_spark.createDataFrame(RULES, RULE_SCHEMA))
    assert to_multiset(result.select("url", "rule").collect()) == to_multiset(expected)


def test_handles_empty_inputs(either_spark):
    pages = either_spark.createDataFrame([("http://a.net/",)], "url string")
    rules = either_spark.createDataFrame(RULES, RULE_SCHEMA)
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
    assert apply_url_rules(pages, rules.limit(0), default="block").first()[-2:] == (
        None,
        "block",
    )


def test_digest_index_resolves_hash_collisions_by_key(tmp_path):
    table = pa.table(
        {"key": ["a", "b", "c", "dd"], "digest": [1, 1, 1, 2], "value": [1, 2, 3, 4]}
    )
    (index_path := tmp_path / "index").write_bytes(DigestIndex.serialize(table))
    index = DigestIndex(str(index_path), digest=len)
    assert index.get(["c", "x", "", "dd", "zz", "long", "a"], "value") == (
        [3, None, None, 4, None, None, 1]
    )
