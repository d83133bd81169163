"""Read the standard corpus tables from a data directory and locate the default tokenizers."""

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}

# Token id appended to every document in a packed sequence.
EOS_TOKEN_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` and select whichever of its standard columns are present."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return df.select(
        *(column for column in TABLE_COLUMNS[table_name] if column in df.columns)
    )


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_sentencepiece_model_file() -> str:
    """Return the path of the SentencePiece model in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
