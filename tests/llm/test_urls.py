"""Tests comparing the URL digest index with brute-force rule matching. All URLs are synthetic."""

import random

import pytest

from faultcast.errors import InvalidInputError
from faultcast.llm.queries import URL_RULES, url_verdicts
from faultcast.llm.urls import build_url_index, classify_urls
from tests.helpers import get_physical_plan
from tests.llm import plain

RULE_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/a#b",
    "http://Éxample.com/EN/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://a.org/x?next=http://b.net/es/",
    "http://.net/fr/\nline",
    "http://" + "a." * 200_000 + "net/es/" + "p" * 200_000,
]


def assert_verdicts(spark, urls, rules, **options):
    index = build_url_index(spark.createDataFrame(list(rules), RULE_SCHEMA), **options)
    pages_df = spark.createDataFrame(
        [(url, 1, 2) for url in urls], "url string, verdict int, key int"
    )
    rows = classify_urls(pages_df, index).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        plain.get_url_verdict(url, rules) for url in urls
    ]
    assert all(row.key == 2 for row in rows)


def test_corpus_verdicts_match_reference_without_shuffle(spark, corpus):
    verdicts_df = url_verdicts(spark, corpus)
    assert "Exchange" not in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)
    expected = [
        (page["page_id"], *plain.get_url_verdict(page["url"], URL_RULES))
        for page in plain.read_table(corpus, "pages")
    ]
    assert sorted(map(tuple, verdicts_df.collect())) == sorted(expected)


@pytest.mark.parametrize(
    "urls, rules",
    [(EDGE_CASE_URLS * 2, URL_RULES), (EDGE_CASE_URLS, ()), ([], URL_RULES)],
)
def test_handles_edge_case_urls_and_empty_tables(spark, urls, rules):
    assert_verdicts(spark, urls, rules)


def test_verdicts_match_reference_with_hash_collisions_segments_and_tied_rules(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("x/é", k=4)
        )

    rules = [
        (rng.choice(["allow", "block"]), h, p[: rng.randint(0, 4)])
        for h, p in (generate_host_and_path() for _ in range(300))
    ]
    urls = ["https://" + "".join(generate_host_and_path()) for _ in range(3000)]
    assert_verdicts(spark, urls, rules, digest_bits=4, segment_keys=50)


@pytest.mark.parametrize(
    "rule",
    [("maybe", "a", "/"), (None, "a", "/"), ("block", None, "/"), ("block", "a", "x")],
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(InvalidInputError):
        build_url_index(spark.createDataFrame([rule], RULE_SCHEMA))
