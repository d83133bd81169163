"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import pytest
from pyspark.sql import functions as F

from acquaint.llm import near_duplicates
from acquaint.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from acquaint.llm.sketches import SimilarityConfig
from acquaint.llm.skew import with_group_totals
from acquaint.plans.sizes import measure
from tests.frames import rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate near-threshold clusters, overlapping windows, templated texts and edge cases."""
    texts = []
    for cluster_id, (num_words, num_copies) in enumerate(
        [(12, 6), (60, 25), (150, 40), (900, 12), (9000, 3)]
    ):
        base_text = generate_text(cluster_id, num_words)
        texts += [
            replace_random_words(
                base_text, (cluster_id, n), n % 5 * (num_words // 110 + 1)
            )
            for n in range(num_copies)
        ]
    source_words = generate_text("ribbon", 900).split()
    template = generate_text("template", 100)
    texts += [
        " ".join(source_words[start : start + 200]) for start in range(0, 700, 20)
    ]
    texts += [
        f"{template} {generate_text(('tail', n // 2), 10 + n)}" for n in range(40)
    ]
    return [
        *texts,
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "a\u00a0b",
    ]


@pytest.mark.parametrize("block_texts", [512, 4])
def test_groups_match_brute_force(spark, block_texts):
    texts = generate_near_duplicate_texts()
    groups_df = group_near_duplicates(
        make_documents_from_texts(spark, texts), block_texts=block_texts
    )
    assert rows(groups_df) == brute_force.near_duplicate_groups(dict(enumerate(texts)))


def test_groups_pairs_at_similarity_threshold_but_not_below(cluster):
    texts = []
    for quarter_size in [*range(1, 60), 250, 2_000]:
        for extra_words in (0, 1):
            words = generate_text(
                (quarter_size, extra_words), 4 * quarter_size + 4 + extra_words
            ).split()
            texts += [" ".join(words), " ".join(words[: 3 * quarter_size + 4])]
    dropped_df = group_near_duplicates(make_documents_from_texts(cluster, texts)).where(
        "NOT kept"
    )
    assert rows(dropped_df, "doc_id", "component_id") == [
        (n + 1, n) for n in range(0, len(texts), 4)
    ]


@pytest.fixture
def seats(monkeypatch):
    """Record the input row count of each cross-block comparison."""
    row_counts = []
    original_fn = near_duplicates._seats_across_blocks

    def record_row_count(*args):
        df = original_fn(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(near_duplicates, "_seats_across_blocks", record_row_count)
    return row_counts


def test_duplicate_pairs_with_shared_template_skip_cross_block_comparison(spark, seats):
    pages = [
        f"{generate_text('template', 60)} {replace_random_words(generate_text(n, 16), n, 16)}"
        for n in range(1_000)
    ]
    texts = [text for page in pages for text in (page, f"{page} twin")]
    groups_df = group_near_duplicates(make_documents_from_texts(spark, texts))
    assert rows(groups_df, "doc_id", "component_id") == [
        (n, n - n % 2) for n in range(2_000)
    ]
    assert sum(seats) == 0


def test_large_sets_of_similar_texts_skip_cross_block_comparison(spark, seats):
    base_text = generate_text("base", 120)
    template = generate_text("template", 100)
    texts = [
        *(replace_random_words(base_text, n, n % 3) for n in range(3_000)),
        *(
            f"{template} {replace_random_words(generate_text(n, 25), n, 25)}"
            for n in range(3_000)
        ),
    ]
    groups_df = group_near_duplicates(
        make_documents_from_texts(spark, texts), block_texts=64
    )
    assert rows(groups_df.where("kept"), "doc_id") == [
        (n,) for n in (0, *range(3_000, 6_000))
    ]
    assert sum(seats) == 0


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    records = [
        (3, text),
        (3, text),
        (7, text.upper()),
        (None, other_text),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, records))
    assert rows(group_near_duplicates(docs_df), "doc_id", "component_id") == [
        *[(3, 3), (3, 3), (7, 3)],
        *[(8, 8), (9, 9)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df) == rows(
        docs_df.where("doc_id IN (3, 8, 9)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_from_texts(spark, [])).count() == 0


def test_config_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="sketch_size"):
        SimilarityConfig(sketch_size=4)


def test_group_totals_spread_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_table = measure(
        session.range(9_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    )
    totals_df = with_group_totals(skewed_table, "key", "min(id) AS first")
    result = totals_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(result) == 9_000 and (result["first"] == result["key"]).all()
    assert (
        set(result["members"]) == {1, 3_000}
        and result.groupby("task").size().max() < 1_400
    )
