"""Test contamination detection on documents with injected benchmark items."""

import numpy as np
import pytest

from acquaint.llm import decontamination, item_windows
from acquaint.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.frames import frame, rows
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [generate_text(("item", n), 14 + 3 * n) for n in range(20)]

# Synthetic questions: some of one to four words, and some in Chinese and Japanese.
SHORT_ITEMS = [
    *(
        "Ribosome?",
        "Define entropy.",
        "Name three primes.",
        "Who wrote Der Zauberberg?",
    ),
    *(
        "两个质数的和是四十，它们的积最大是多少？",
        "日本で二番目に高い山は何ですか。",
        "勾股",
    ),
]


def make_benchmark_df(spark, texts):
    return frame(spark, "item_id bigint, text string", list(enumerate(texts)))


def test_locates_injected_items_ignoring_case_and_punctuation(spark):
    texts = [
        f"{generate_text(0, 40)} {BENCHMARK_ITEMS[0]} {generate_text(1, 40)}",
        BENCHMARK_ITEMS[1].upper().replace(" ", "!!\n"),
        f"{BENCHMARK_ITEMS[2]} {generate_text(2, 60_000)} {BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[2]}",
        " ".join([BENCHMARK_ITEMS[4]] * 1_500),
        f"{generate_text(3, 30)} {' '.join(BENCHMARK_ITEMS[19].split()[:20])} {generate_text(4, 80)}",
        generate_text(5, 500),
        None,
        "",
    ]
    result = find_contamination(
        make_documents_from_texts(spark, texts),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert collect_by_doc_id(result, "matches") == {
        0: [(1.0, 0, 40, 54)],
        1: [(1.0, 1, 0, 17)],
        2: [(1.0, 3, 60_020, 60_043), (1.0, 2, 0, 20)],
        3: [(1.0, 4, 0, 26)],
    } | dict.fromkeys(range(4, 8), [])
    assert rows(result.select("contaminated", "similarity").distinct()) == [
        (False, 0),
        (True, 1),
    ]


def max_dice_overlap(text: str, item: str) -> float:
    """Return the maximum Dice coefficient between ``item`` and any window of ``text``.

    No two items share a shingle, so all shingles have equal weight.
    """
    text_shingles, item_shingles = (
        [*zip(*(words[n:] for n in range(5)))] for words in (text.split(), item.split())
    )
    windows = [
        text_shingles[n : n + len(item_shingles)]
        for n in range(max(len(text_shingles) - len(item_shingles), 0) + 1)
    ]
    return max(
        2 * len({*window} & {*item_shingles}) / len(window + item_shingles)
        for window in windows
    )


def test_edited_and_truncated_item_scores_match_exhaustive_window_scan(spark):
    edited_items = [
        replace_random_words(BENCHMARK_ITEMS[n % 20], n, 1 + n % 3) for n in range(180)
    ]
    texts = [
        *(
            f"{generate_text(n, 9)} {edited_item} {generate_text(-n, 9)}"
            for n, edited_item in enumerate(edited_items)
        ),
        *(item.rsplit(" ", 4)[0] for item in BENCHMARK_ITEMS),
    ]
    expected = {
        n: max_dice_overlap(text, BENCHMARK_ITEMS[n % 20])
        for n, text in enumerate(texts)
    }
    expected = {
        n: pytest.approx(score) for n, score in expected.items() if score >= 0.75
    }
    docs = make_documents_from_texts(spark, texts)
    benchmark = make_benchmark_df(spark, BENCHMARK_ITEMS)

    exhaustive_result = find_contamination(
        docs, benchmark, MatchConfig(radius=64, blocks=64)
    )
    assert (
        collect_by_doc_id(exhaustive_result.where("contaminated"), "similarity")
        == expected
    )
    default_scores = collect_by_doc_id(
        find_contamination(docs, benchmark).where("contaminated"), "similarity"
    )
    assert default_scores == expected and len(expected) > 95


def test_detects_matches_at_similarity_threshold(spark):
    items = [generate_text(("borderline", n), 24) for n in range(500)]
    # Replacing a middle word changes 5 of an item's 20 shingles.
    texts = [
        " ".join([*words[:12], "changed", *words[13:]])
        for words in map(str.split, items)
    ]
    result = find_contamination(
        make_documents_from_texts(spark, texts), make_benchmark_df(spark, items)
    )
    assert result.where("similarity = 0.75").count() >= 0.99 * len(items)


def test_prompt_shared_by_all_items_is_not_flagged(spark):
    prompt = generate_text("prompt", 50)
    items = [f"{prompt} {generate_text(('question', n), 10)}" for n in range(30)]
    docs = make_documents_from_texts(
        spark,
        [f"{prompt} {generate_text('own', 10)}", items[7], f"{items[8]} {items[21]}"],
    )
    result = find_contamination(docs, make_benchmark_df(spark, items))
    assert collect_by_doc_id(result, "matches.item_id") == {0: [], 1: [7], 2: [21, 8]}


def test_detects_short_and_unspaced_items(spark):
    contaminated_texts = [
        f"{generate_text(n, 7)} {item}{'后来' * n} {generate_text(-n, 7)}"
        for n, item in enumerate(SHORT_ITEMS)
    ]
    near_misses = [
        "Who wrote Der Prozess?",
        "Ribosomes",
        "两个质数的和是四十",
        "wrote der",
    ]
    result = find_contamination(
        make_documents_from_texts(spark, contaminated_texts + near_misses),
        make_benchmark_df(spark, SHORT_ITEMS),
    )
    assert collect_by_doc_id(result.where("contaminated"), "matches") == {
        n: [(1.0, n, 7, 7 + num_words)]
        for n, num_words in enumerate([1, 2, 3, 4, 18, 15, 2])
    }


def test_sharded_benchmark_returns_same_matches_in_one_corpus_scan(
    cluster, monkeypatch
):
    prompt = generate_text("prompt", 20)
    corpus_scan_flags = []
    original_scan = decontamination.with_text_results
    items = [
        *SHORT_ITEMS,
        *(f"{prompt} {item}" for item in BENCHMARK_ITEMS),
        *BENCHMARK_ITEMS[:3],
        BENCHMARK_ITEMS[0],
    ]
    texts = [
        f"{replace_random_words(item, n, n % 2)} {items[n // 2]}"
        for n, item in enumerate(items)
    ]
    texts += [
        *[texts[9]] * 20,
        " ".join([BENCHMARK_ITEMS[2]] * 500),
        BENCHMARK_ITEMS[2].rsplit(" ", 3)[0],
        None,
    ]
    docs = with_conflicting_columns(make_documents_from_texts(cluster, texts))
    benchmark = make_benchmark_df(cluster, items)
    unsharded = collect_by_doc_id(find_contamination(docs, benchmark), "matches")

    def spy_scan(df, *args):
        corpus_scan_flags.append("item_id" not in df.columns)
        return original_scan(df, *args)

    monkeypatch.setattr(decontamination, "with_text_results", spy_scan)
    assert (
        collect_by_doc_id(
            find_contamination(docs, benchmark, shard_shingles=120), "matches"
        )
        == unsharded
    )
    assert (
        sum(corpus_scan_flags) == 1
        and sum(map(bool, unsharded.values())) == len(texts) - 1
    )


def test_lookup_loads_only_one_index_partition(monkeypatch):
    shingles = np.random.default_rng(0).integers(2**62, size=(3_200, 20))
    weights = np.ones(20, np.int16)
    items = [
        item_windows.Item(n, 5, item_shingles, weights)
        for n, item_shingles in enumerate(shingles)
    ]
    shard = item_windows.BenchmarkShard(items, MatchConfig())
    loaded_items = []
    original_shelf_cls = item_windows.Shelf
    monkeypatch.setattr(
        item_windows,
        "Shelf",
        lambda *args: loaded_items.extend(args[0]) or original_shelf_cls(*args),
    )
    segment = item_windows.Segment(0, 5, False, shingles[77])
    assert shard.matches(segment, weights) == [(1.0, 77, 0, 24)]
    assert len(loaded_items) == len(items) / 100


def test_edge_case_items_and_rows(spark):
    items = [None, "", "Yes it is.", BENCHMARK_ITEMS[0], BENCHMARK_ITEMS[0], "?!"]
    benchmark = with_conflicting_columns(make_benchmark_df(spark, items))
    entries = [
        (1, BENCHMARK_ITEMS[0]),
        (1, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[0]),
        (2, "Yes it is."),
        (3, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, [*entries, (4, "?!")]))
    result = find_contamination(docs, benchmark.union(benchmark))
    assert rows(result, "matches.item_id") == [([],), ([],), ([2],), *[([4, 3],)] * 3]
    assert rows(drop_contaminated(docs, benchmark)) == rows(docs.where("doc_id > 2"))


def test_empty_inputs(spark):
    assert drop_contaminated(
        make_documents_from_texts(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
    assert (
        find_contamination(
            make_documents_from_texts(spark, []),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
        ).count()
        == 0
    )
