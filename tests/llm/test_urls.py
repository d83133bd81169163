"""Tests for URL rules against a reference implementation and the classifier on held-out URLs."""

from dataclasses import astuple

import pytest

from acquaint.llm.queries import URL_RULES
from acquaint.llm.url_examples import generate_example_urls
from acquaint.llm.urls import apply_rules, filter_urls, train_url_model
from tests.frames import frame, rows
from tests.llm import brute_force
from tests.llm.corpora import get_physical_plan, generate_text, with_conflicting_columns

LABELED_URLS_SCHEMA = "url string, verdict string"

URLS = [
    *(
        "https://example.com/en/1",
        "https://WWW.Example.com/en/1?a=b",
        "http://a.example.com/EN/",
    ),
    *("http://notexample.com/en/", "http://example.com", "http://example.com?x=/en/"),
    *(
        "http://a.net/fr/#b",
        "http://a.net/fr",
        "http://a.net:80/es/",
        "http://ÄK.org/é\n/://com/",
    ),
    *(
        "example.com/en/",
        "x://net/es/",
        "://",
        "",
        None,
        "http://a.org/" + "long/" * 20_000,
    ),
]


def generate_labeled_urls(seeds: range) -> list[tuple[str, str]]:
    """Generate synthetic (url, verdict) pairs in which gambling and pill sites are blocked."""
    verdict_by_topic = {
        "casino": "block",
        "pills": "block",
        "library": "allow",
        "garden": "allow",
    }
    url_templates = [
        "https://{0}-{1}.example.org/{2}",
        "http://{0}.example.org/{1}/{2}",
    ]
    return [
        (url_templates[n % 2].format(generate_text((n, topic), 1), topic, n), verdict)
        for n in seeds
        for topic, verdict in verdict_by_topic.items()
    ]


def make_pages_df(spark, urls):
    return frame(spark, "page_id bigint, url string", list(enumerate(urls)))


@pytest.fixture(scope="module")
def model(spark):
    invalid_records = [
        (None, "allow"),
        ("http://a.org/", None),
        ("http://a.org/", "maybe"),
    ]
    return train_url_model(
        frame(
            spark,
            LABELED_URLS_SCHEMA,
            generate_labeled_urls(range(40)) * 2 + invalid_records,
        )
    )


def test_rules_match_reference_implementation(spark):
    result_df = apply_rules(
        with_conflicting_columns(make_pages_df(spark, URLS)), URL_RULES
    )
    rules = list(map(astuple, URL_RULES))
    expected = [
        (n, *brute_force.match_url_rule(url, rules)) for n, url in enumerate(URLS)
    ]
    assert rows(result_df, "page_id", "host", "path", "rule", "verdict") == expected


def test_classifies_held_out_urls_correctly(spark, model):
    labeled_urls = generate_labeled_urls(range(100, 130))
    classified_df = filter_urls(
        make_pages_df(spark, [url for url, _ in labeled_urls]), [], model
    )
    assert rows(classified_df, "url", "verdict") == sorted(labeled_urls)


def test_model_trained_on_example_urls_has_high_precision_and_recall(
    spark, record_property
):
    model = train_url_model(generate_example_urls(spark))
    held_out_df = generate_example_urls(spark, size=3_000, seed=1).withColumnRenamed(
        "verdict", "label"
    )
    true_positives_expr = "count_if(label = 'block' AND verdict = 'block')"
    metric_exprs = [
        f"{true_positives_expr} / count_if({column} = 'block')"
        for column in ("verdict", "label")
    ]
    precision, recall = (
        filter_urls(held_out_df, [], model).selectExpr(*metric_exprs).first()
    )
    record_property("precision and recall", (precision, recall))
    assert precision > 0.93 and recall > 0.93


def test_rule_overrides_classifier(spark, model):
    urls = ["http://casino.com/pills/1", "http://garden.net/es/library/"]
    classified_df = filter_urls(make_pages_df(spark, urls), URL_RULES, model)
    assert rows(classified_df.selectExpr("rule", "verdict", "score > 0.5")) == [
        ("com/", "allow", True),
        ("net/es/", "block", False),
    ]


def test_classifies_malformed_and_duplicate_urls_without_python_udf_or_shuffle(
    spark, model
):
    pages_df = with_conflicting_columns(make_pages_df(spark, URLS))
    classified_df = filter_urls(pages_df.union(pages_df), URL_RULES, model)
    assert classified_df.where(
        "verdict IS NOT NULL AND score BETWEEN 0 AND 1"
    ).count() == 2 * len(URLS)
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert filter_urls(make_pages_df(spark, []), URL_RULES, model).count() == 0
    classified_df = filter_urls(
        make_pages_df(spark, URLS[:1]),
        [],
        train_url_model(frame(spark, LABELED_URLS_SCHEMA, [])),
    )
    assert rows(classified_df, "verdict", "score") == [("allow", 0.5)]
