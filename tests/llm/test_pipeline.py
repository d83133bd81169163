"""End-to-end tests for the corpus pipeline stages."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from acquaint.llm.corpus import default_tokenizer_file
from acquaint.plans.lineage import spool
from tests.frames import frame, rows
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 30)

# Fake credential, used only for testing.
CREDENTIAL = "5f0c1e7a9b3d4c2e8f6a0b1c7d9e3f24"

CLEAN_DOCS = {n: generate_text(n, 60 + n, ["en", "de"][n % 2]) for n in range(60)} | {
    60: generate_text(60, 30_000)
}
UNKNOWN_LANGUAGE_DOCS = {100: None, 101: "", 102: "123 456 !!!"}
DUPLICATE_DOCS = {110: CLEAN_DOCS[2], 112: replace_random_words(CLEAN_DOCS[40], 0, 1)}
CONTAMINATED_DOCS = {
    120: f"{generate_text(120, 50)} {BENCHMARK_ITEM}",
    122: f"{generate_text(122, 50)} define entropy.",
}
SECRET_DOCS = {
    130: f'{generate_text(130, 20)} token = "{CREDENTIAL}" {generate_text(131, 20)}'
}


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = frame(
        spark,
        "item_id bigint, text string",
        [(0, BENCHMARK_ITEM), (1, "Define entropy")],
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, data_dir):
    texts = (
        CLEAN_DOCS
        | UNKNOWN_LANGUAGE_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | SECRET_DOCS
    )
    records = [
        (n, text, ["en", "de"][n % 2] if n % 7 else None) for n, text in texts.items()
    ]
    docs_df = input_df = with_conflicting_columns(
        make_documents_df(spark, [*records, records[0], (103, "αβγ δεζ")])
    )
    expected_final = CLEAN_DOCS | {
        130: SECRET_DOCS[130].replace(CREDENTIAL, "<SECRET>")
    }
    expected_by_stage = [
        CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | SECRET_DOCS,
        CLEAN_DOCS | CONTAMINATED_DOCS | SECRET_DOCS,
        CLEAN_DOCS | SECRET_DOCS,
        expected_final,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = spool(stage(spark, docs_df, data_dir))
        assert (
            docs_df.dtypes == input_df.dtypes
            and collect_by_doc_id(docs_df, "text") == expected
        )
    assert docs_df.where("n_chars = length(text)").count() == len(expected_final)

    token_ids_by_doc = dict.fromkeys(expected_final, b"")
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    for doc_id, _, piece_bytes in rows(packed_df, "doc_id", "piece", "ids"):
        token_ids_by_doc[doc_id] += piece_bytes
    decode = Tokenizer.from_file(default_tokenizer_file()).decode
    assert {
        n: decode(np.frombuffer(token_bytes, "<u4")[:-1])
        for n, token_bytes in token_ids_by_doc.items()
    } == expected_final


@pytest.mark.parametrize(
    "entries", [[], [(None, None), (1, None)]], ids=["empty", "nulls"]
)
def test_corpus_without_text_returns_no_sequences(spark, data_dir, entries):
    make_documents_df(spark, entries).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_failed_run_resumes_and_retains_at_most_two_checkpoints(
    spark, data_dir, tmp_path, monkeypatch
):
    checkpoint_dir = tmp_path / "progress"
    stage_calls = []

    def list_checkpointed_stages():
        return sorted(path.name.split("-")[0] for path in checkpoint_dir.glob("*/*"))

    def run_fake_stage(name, spark, docs_df, data_dir):
        stage_calls.append((name, list_checkpointed_stages()))
        if len(stage_calls) == 3:
            raise RuntimeError("stopped on purpose")
        return docs_df.withColumn("text", F.concat("text", F.lit(name)))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(run_fake_stage, name)) for name in "abcd"],
    )
    make_documents_df(spark, [(1, "")]).write.parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(RuntimeError, match="on purpose"):
        corpus_pipeline.resume(spark, data_dir, str(checkpoint_dir))
    assert collect_by_doc_id(
        corpus_pipeline.resume(spark, data_dir, str(checkpoint_dir)), "text"
    ) == {1: "abcd"}
    assert stage_calls == [
        ("a", []),
        ("b", ["a"]),
        ("c", ["b"]),
        ("c", ["b"]),
        ("d", ["b", "c"]),
    ]
    assert list_checkpointed_stages() == ["b", "d"]

    make_documents_df(spark, [(2, "")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.resume(spark, data_dir, str(checkpoint_dir)).count() == 2
