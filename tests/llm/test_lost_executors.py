"""Tests that multi-pass operators return the same rows under repeated executor loss."""

from acquaint.llm.alignment import align_tokens, count_links, score_alignments
from acquaint.llm.collocations import mine_phrases
from acquaint.llm.corpus import default_sentencepiece_model_file, default_tokenizer_file
from acquaint.llm.near_duplicates import drop_near_duplicates
from acquaint.llm.site_style import build_style_tree, extract_main_text
from acquaint.llm.token_spans import TokenizerPair
from acquaint.plans.lineage import spool
from tests.frames import frame, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    make_documents_from_texts,
    generate_text,
)

TEXTS = [generate_text(n, 120) for n in range(6)]


def test_alignment_counts_survive_executor_loss(spark, losses):
    tokenizer_pair = TokenizerPair.from_files(
        default_tokenizer_file(), default_sentencepiece_model_file()
    )
    aligned_df = spool(
        align_tokens(make_documents_from_texts(spark, TEXTS), tokenizer_pair)
    )
    scored_df = score_alignments(aligned_df, count_links(aligned_df))
    losses.strike()
    report_columns = (
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
    )
    assert rows(scored_df, *report_columns) == sorted(
        map(tuple, brute_force.alignment_reports(TEXTS))
    )


def test_phrase_ranks_survive_executor_loss(spark, losses):
    records = [(text, "en") for n, text in enumerate(TEXTS) for _ in range(n)]
    phrases_df = mine_phrases(
        frame(spark, "text string, lang string", records), top=20, least_count=3
    )
    losses.strike()
    assert rows(phrases_df) == brute_force.top_collocations(records, 20, 3) != []


def test_template_removal_survives_executor_loss(spark, losses):
    template = generate_text("template", 40)
    records = [("x://h/", f"<div>{template}</div><div>{text}</div>") for text in TEXTS]
    pages_df = frame(spark, "url string, html string", records)
    extracted_df = extract_main_text(pages_df, build_style_tree(pages_df))
    losses.strike()
    assert rows(extracted_df, "text") == sorted(zip(TEXTS))


def test_near_duplicate_removal_survives_executor_loss(spark, losses):
    deduplicated_df = drop_near_duplicates(
        make_documents_from_texts(
            spark, TEXTS + [replace_random_words(text, 0, 1) for text in TEXTS]
        )
    )
    losses.strike()
    assert rows(deduplicated_df, "doc_id") == sorted(zip(range(len(TEXTS))))
