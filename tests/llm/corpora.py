"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th ing wh ly ed sh ould ight".split(),
    "de": "sch ung keit ü ein pf ach tz".split(),
    "ru": "ст ов ни ка пр ый ло ть".split(),
}

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "Score spans labels found new digest node members identity repeats row_id is_kept redacted "
    "length sequence_id offset host verdict codes a.b key value nodes groups rest n_best x words"
).split()


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate synthetic words from the syllables of a language."""
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(f"{seed}")
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, entries: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    values = [
        (doc_id, text, *(lang or [None]), None, None if text is None else len(text))
        for doc_id, text, *lang in entries
    ]
    return frame(spark, DOCUMENTS_SCHEMA, values)


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    """Build a documents DataFrame using each text's list index as its ``doc_id``."""
    return make_documents_df(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column to ``df`` for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    """Collect one column into a dict keyed by ``doc_id``."""
    return dict(map(tuple, df.select("doc_id", column).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
