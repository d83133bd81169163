"""Test corpus queries on the standard tables against SQL, reference code and held-out labels."""

import hashlib
import html
import os
import re
import zlib
from dataclasses import astuple

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acquaint.llm import queries
from acquaint.llm.corpus import TABLE_COLUMNS, default_tokenizer_file
from tests.comparison import assert_same_table
from tests.frames import rows
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        yield connection


@pytest.fixture(scope="module")
def texts(database):
    entries = database.sql("SELECT doc_id, text FROM documents ORDER BY 1").fetchall()
    return {doc_id: text or "" for doc_id, text in entries}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.strongest_phrases, queries.STRONGEST_PHRASES_SQL),
    ],
    ids=["near_duplicates", "archives", "vectors", "phrases"],
)
def test_query_matches_reference_sql(spark, data_dir, database, query, statement):
    assert_same_table(
        query(spark, data_dir).toArrow(), database.sql(statement).to_arrow_table()
    )


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, data_dir, database, texts
):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.casefold()), ""])

    items = [
        normalize(text)
        for (text,) in database.sql("SELECT text FROM benchmark").fetchall()
    ]
    expected = [
        (n, any(map(normalize(text).__contains__, items))) for n, text in texts.items()
    ]
    result = queries.contaminated_documents(spark, data_dir)
    assert (
        rows(result, "doc_id", "contaminated") == expected
        and result.where("contaminated").count()
    )


def test_language_accuracy_on_held_out_documents(spark, data_dir, database, texts):
    true_langs = dict(
        database.sql("SELECT doc_id, lang FROM documents ORDER BY 1").fetchall()
    )
    held_out = queries.document_languages(spark, data_dir).where("held_out")
    predictions = rows(held_out, "doc_id", "lang_pred")
    assert [n for n, _ in predictions] == [
        n for n in true_langs if zlib.crc32(b"%d" % n) % 4 == 2
    ]
    assert (
        np.mean(
            [
                true_langs[n] == lang
                for n, lang in predictions
                if true_langs[n] and texts[n]
            ]
        )
        > 0.98
    )


@pytest.mark.parametrize("data_dir", ["sf0.01"], indirect=True)
def test_toxicity_f1_on_held_out_documents(spark, data_dir, database):
    scores = queries.toxicity_scores(spark, data_dir).where("held_out").toPandas()
    assert all(zlib.crc32(b"%d" % n) % 5 == 0 for n in scores["doc_id"])
    scores = scores.merge(database.sql("FROM labels").df(), on="doc_id")
    true_positives = (scores["predicted"] & scores["toxic"]).sum()
    assert (
        2 * true_positives / (scores["predicted"].sum() + scores["toxic"].sum()) > 0.7
    )


@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
@pytest.mark.parametrize(
    ("query", "is_held_out"),
    [(queries.document_languages, "% 4 = 2"), (queries.toxicity_scores, "% 5 = 0")],
    ids=["languages", "toxicity"],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_dir, texts, tmp_path, query, is_held_out
):
    for table, label_col, wrong_label in (
        ("documents", "lang", "'xx'"),
        ("labels", "toxic", "1 - toxic"),
    ):
        corrupted_label = F.expr(
            f"if(crc32(string(doc_id)) {is_held_out}, {wrong_label}, {label_col})"
        )
        source_df = spark.read.parquet(f"{data_dir}/{table}.parquet")
        source_df.withColumn(label_col, corrupted_label).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    expected, actual = (
        collect_by_doc_id(query(spark, str(directory)), "score")
        for directory in (data_dir, tmp_path)
    )
    assert expected.keys() == texts.keys() and actual == pytest.approx(
        expected, abs=1e-6
    )


def test_url_verdicts_follow_matching_rule(spark, data_dir, database):
    urls = dict(database.sql("SELECT page_id, url FROM pages").fetchall())
    rules = list(map(astuple, queries.URL_RULES))
    for page in queries.url_verdicts(spark, data_dir).collect():
        *parts, verdict = brute_force.match_url_rule(urls.pop(page.page_id), rules)
        assert page[1:5] == (
            *parts,
            verdict or ("block" if page.score > 0.5 else "allow"),
        )
        is_suspicious = re.search("casino|pills|adult|bets|spam|ads-", page.host)
        assert verdict or page.verdict == ("block" if is_suspicious else "allow"), page
    assert not urls


def test_packed_pieces_have_valid_checksums_and_little_padding(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    token_ids = {
        n: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for n, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) < 1.01 * total_tokens / 1024


def test_secret_reports_match_reference(spark, data_dir, texts):
    result = queries.secret_spans(spark, data_dir).drop("spans")
    assert rows(result) == [
        (n, *brute_force.secret_pattern_report(text)) for n, text in texts.items()
    ]


def test_license_reports_match_reference(spark, data_dir, texts):
    result = queries.license_labels(spark, data_dir).drop("labels", "score")
    assert rows(result) == [
        (n, *brute_force.license_report(text)) for n, text in texts.items()
    ]


def test_alignment_reports_match_reference(spark, data_dir, texts):
    expected = [
        (n, *metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for n, (*metrics, groups) in zip(
            texts, brute_force.alignment_reports([*texts.values()])
        )
    ]
    assert rows(queries.token_alignments(spark, data_dir)) == expected


def test_main_text_matches_article_element(spark, data_dir, database):
    def extract_article(markup):
        inner_html = "".join(re.findall("(?s)<article>(.*)</article>", markup or ""))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    pages = database.sql("SELECT page_id, url, html FROM pages ORDER BY 1").fetchall()
    assert rows(queries.main_texts(spark, data_dir)) == [
        (*p[:2], *extract_article(p[2])) for p in pages
    ]
