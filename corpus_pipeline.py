"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last preserve the columns of ``docs``, including extra columns of any name. Every stage
processes texts without truncation, ignores nulls in columns it does not use, and returns an empty
table for empty input. Run as a script to write the sequences:

    spark-submit --py-files acquaint.zip corpus_pipeline.py TABLES OUTPUT [--progress FOLDER]
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.llm.corpus import EOS_TOKEN_ID, default_tokenizer_file, read_corpus_table
from acquaint.llm.decontamination import drop_contaminated
from acquaint.llm.language import drop_unidentified, train_language_model
from acquaint.llm.near_duplicates import drop_near_duplicates
from acquaint.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from acquaint.llm.secret_patterns import bootstrap_examples
from acquaint.llm.secret_scan import redact_secrets, train_secret_tagger
from acquaint.plans.lineage import Workspace, release, save, new_work_dir
from acquaint.session import build_session
from acquaint.sources.files import glob_paths


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or do not mostly match a language in the ``lang`` column.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but still
    classified; if no row has a ``lang``, every text containing a letter is kept. Duplicate rows are
    kept or dropped together.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and empty texts never match other documents and are kept. Rows with a null id are dropped,
    and duplicate rows are collapsed to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or
    dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` if present, keeping every document.

    Null and empty texts are unchanged, and duplicate rows are masked identically.
    """
    redacted = redact_secrets(docs, train_secret_tagger(bootstrap_examples(docs)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every piece of every document, with its token ids and its position in a sequence.

    A null or empty text yields only the EOS token. Duplicate rows and rows with a null id get their
    own positions, and among pieces of equal length the earlier one is packed first.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, default_tokenizer_file(), EOS_TOKEN_ID)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_copy),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each output is written as Parquet and read by the next."""
    return resume(spark, sf_dir, new_work_dir(spark, "pipeline"))


def resume(spark: SparkSession, sf_dir: str, progress: str) -> DataFrame:
    """Run the pipeline, resuming after the last completed stage in the ``progress`` directory.

    Stage outputs are reused only if the input files are unchanged. When a stage completes, its
    intermediate data is deleted, as is the previous stage's output unless an earlier run wrote it.
    """
    run_dir = f"{progress}/{_compute_fingerprint(spark, sf_dir)}"
    docs = read_corpus_table(spark, sf_dir, "documents")
    pending = STAGES
    for stage_number, (name, _) in enumerate(STAGES, 1):
        if success_markers := glob_paths(spark, f"{run_dir}/{name}-*/_SUCCESS"):
            docs = spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS"))
            pending = STAGES[stage_number:]
    for name, stage in pending:
        with Workspace():
            result = save(stage(spark, docs, sf_dir), run_dir, name)
        release(docs)
        docs = result
    return docs


def _compute_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the stage names and the input files' paths, sizes and modification times."""
    table_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_paths)
    )
    digest = files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return hashlib.sha256(repr([digest, *dict(STAGES)]).encode()).hexdigest()[:32]


def main() -> None:
    """Run the pipeline and write its sequences to a new directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument("--progress", help="folder from which a stopped run continues")
    args, spark = parser.parse_args(), build_session()
    with Workspace():
        progress = args.progress or new_work_dir(spark, "pipeline")
        pieces = resume(spark, args.tables, progress)
        assemble_sequences(pieces).write.parquet(args.output)
        release(pieces)


if __name__ == "__main__":
    main()
