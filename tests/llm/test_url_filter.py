"""Tests for URL classification. All hosts are synthetic."""

import re
from random import Random

import pytest

from millrace.llm.url_filter import Rule, UrlModel, classify_urls
from millrace.sources.tables import create_local_dataframe
from tests.llm.support import WORDS, add_conflicting_columns
from tests.support import multiset, get_executed_plan, rows

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs. Blocked URLs contain a host- or path-specific spam keyword."""
    rng = Random(seed)
    for i in range(count):
        words = rng.choices(WORDS, k=3)
        if blocked := i % 3 == 0:
            position = rng.randrange(3)
            words[position] = (
                "warez" if position == 2 else rng.choice(["casino", "pills"])
            )
        yield "https://{}-{}.test/{}/{}".format(*words, rng.randrange(999)), blocked


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, False), ("no label", None), *[("", False)] * 2]
    return UrlModel.fit(
        create_local_dataframe(
            spark, [*generate_labelled_urls(1, 450), *edge_cases], LABELLED_URLS_SCHEMA
        ),
        buckets=2**13,
    )


def test_classifies_held_out_urls_by_host_and_path_without_python_udf_or_shuffle(
    spark, model
):
    classified_df = classify_urls(
        create_local_dataframe(
            spark, list(generate_labelled_urls(2, 300)), LABELLED_URLS_SCHEMA
        ).coalesce(1),
        model,
    )
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 294
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_executed_plan(classified_df)
    )


def test_parses_host_and_path_from_edge_case_urls(spark, model):
    long_path = "/" + "é" * 200_000
    expected_by_url = {
        "HTTP://Ab.ÉX.test:80/A/b?x=/y#z": ("ab.Éx.test:80", "/A/b"),
        "a://b?c://d/e": ("b", ""),
        "x#y://h/line\nbreak#f": ("h", "/line\nbreak"),
        ":///p": ("", "/p"),
        f"s://h{long_path}": ("h", long_path),
        "example.test/path": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    urls_df = create_local_dataframe(
        spark, [(url,) for url in expected_by_url] * 2, "url string"
    )
    classified_df = classify_urls(
        add_conflicting_columns(urls_df, "host", "score", "verdict", "rule"), model
    )
    assert rows(
        classified_df.where("score BETWEEN 0 AND 1 AND rule IS NULL"),
        "url",
        "host",
        "path",
    ) == {(url, *expected): 2 for url, expected in expected_by_url.items()}


def test_longest_matching_rule_overrides_model(spark, model):
    rules = [
        Rule("allow", "org"),
        Rule("block", "a.org", "/es/"),
        Rule("allow", "org", "/es/xy"),
    ]
    expected = [
        ("http://casino-pills.org/", "org/", "allow"),
        ("http://www.A.org/es/1", "a.org/es/", "block"),
        ("http://a.org/es/xy", "a.org/es/", "block"),
        ("http://ba.org/es/", "org/", "allow"),
        ("http://a.org/ES/", "org/", "allow"),
        ("http://casino-pills.org", None, "block"),
        ("http://river.borg/", None, "allow"),
    ]
    urls_df = create_local_dataframe(spark, [row[:1] for row in expected], "url string")
    assert rows(
        classify_urls(urls_df, model, rules), "url", "rule", "verdict"
    ) == multiset(*expected)


def test_model_fit_without_examples_allows_all_urls(spark):
    empty_df = create_local_dataframe(spark, [], LABELLED_URLS_SCHEMA)
    model = UrlModel.fit(empty_df, buckets=8)
    assert classify_urls(empty_df, model).isEmpty()
    classified_df = classify_urls(
        create_local_dataframe(
            spark, [("http://casino.test", None)], LABELLED_URLS_SCHEMA
        ),
        model,
    )
    assert rows(classified_df, "score", "verdict") == multiset((0.5, "allow"))
