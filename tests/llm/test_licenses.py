"""Test detection of verbatim and reworded license notices."""

import random

import pytest

from acquaint.llm.license_templates import TEMPLATES, LicenseTemplate
from acquaint.llm.licenses import scan_licenses
from acquaint.llm.queries import license_labels
from tests.frames import rows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

PERMISSION_GRANT_TEXT = next(
    template.text for template in TEMPLATES if template.text.startswith("Permission is")
)


def test_base_phrase_positions_match_reference(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "cc",
        "CC BY",
        "by-nc",
        "under the",
        "MIT\nLicense",
        "Apache_License, version",
        "2.0",
    ]
    texts = [" ".join(rng.choices([*parts, "é", "ncé", "\0"], k=n)) for n in range(150)]
    texts += [
        None,
        "...",
        "under the M\u0130T license",
        "cc\u00a0by nc",
        "cc by nc " * 5_000,
    ]
    make_documents_from_texts(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = license_labels(spark, str(tmp_path)).drop("labels", "score")
    assert rows(result) == [
        (n, *brute_force.license_report(text)) for n, text in enumerate(texts)
    ]


def test_each_template_matches_only_its_own_label(spark):
    texts = [
        f"{generate_text(1, 7)} /* {template.text.upper()} */ {generate_text(2, 7)}"
        for template in TEMPLATES
    ]
    result = scan_licenses(make_documents_from_texts(spark, texts))
    assert rows(result, "doc_id", "labels", "notices.start_word", "score") == [
        (n, [template.label], [7], 1) for n, template in enumerate(TEMPLATES)
    ]


def test_reworded_notice_matches_once_and_requires_key_phrases(spark):
    reworded = PERMISSION_GRANT_TEXT.replace(
        "any person", "each and every person"
    ).replace("copy", "print")
    words = PERMISSION_GRANT_TEXT.split()
    texts = [
        reworded,
        PERMISSION_GRANT_TEXT.replace("free of charge", "for a fee"),
        " ".join(sorted(words)),
    ]
    notices = collect_by_doc_id(
        scan_licenses(make_documents_from_texts(spark, [*texts, " ".join(words[2:])])),
        "notices",
    )
    assert [len(notices[n]) for n in range(4)] == [1, 0, 0, 1]
    for [notice] in (notices[0], notices[3]):
        assert (
            notice.label == "mit"
            and 0.7 < notice.coverage < 1
            and not notice.is_verbatim
        )


def test_edge_case_rows_are_scanned_without_python_udfs_or_shuffle(spark):
    entries = [
        (1, None),
        (2, ""),
        *[(3, f"{generate_text(0, 50_000)} All rights reserved")] * 2,
    ]
    result = scan_licenses(with_conflicting_columns(make_documents_df(spark, entries)))
    expected = [(0, [], 0)] * 2 + [(50_003, ["proprietary"], 1)] * 2
    assert rows(result, "n_words", "labels", "score") == expected
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert scan_licenses(make_documents_from_texts(spark, [])).count() == 0


@pytest.mark.parametrize("templates", [[], [LicenseTemplate("mit", "MIT")]])
def test_rejects_missing_or_single_word_templates(spark, templates):
    with pytest.raises(ValueError, match="2 words or more"):
        scan_licenses(make_documents_from_texts(spark, []), templates)
