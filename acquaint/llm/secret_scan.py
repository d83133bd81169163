"""Detect and redact credentials using regex patterns and a trained tagger for what they miss."""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.llm.expressions import unique_column_name, sanitize_text
from acquaint.llm.secret_patterns import find_pattern_spans
from acquaint.llm.secret_tagger import (
    BEGIN,
    SHAPE_CARDINALITIES,
    TOUCHES_PREVIOUS,
    WILDEST,
    SecretTagger,
    extract_token_features,
    fit_tagger,
    tokenize_texts,
    tag_tokens,
)
from acquaint.llm.tasks import prepare_workers, iter_text_chunks, with_text_results
from acquaint.llm.words import lengths_to_offsets
from acquaint.plans.lineage import Workspace, checkpoint

TAGGER_SPAN_KIND = "crf"
SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"

# Number of context tokens on each side of a training excerpt's center token.
EXCERPT_RADIUS = 10


def train_secret_tagger(
    examples: DataFrame, excerpts: int = 5_000, l2: float = 0.3, iterations: int = 60
) -> SecretTagger:
    """Train the tagger on at most ``excerpts`` short excerpts of ``(text, secrets)`` rows.

    ``secrets`` is an array of ``(start, end)`` code point offsets; null is treated as empty. If you
    have no labeled data, see ``secret_patterns.bootstrap_examples``.
    """
    require_positive(excerpts=excerpts, iterations=iterations)
    prepare_workers(examples.sparkSession)
    with Workspace():
        # Checkpoint because the examples may also come from a Python UDF. Both steps in one stage
        # would need two workers per core, and executors keep those workers alive along with
        # everything they load later.
        checkpointed_df = checkpoint(examples.select(sanitize_text(), "secrets"))
        excerpts_df = checkpointed_df.mapInArrow(
            _extract_excerpts, "features array<long>, tags array<long>"
        )
        table = (
            excerpts_df.orderBy(F.xxhash64("features", "tags"))
            .limit(excerpts)
            .toArrow()
        )
    features, tags = (pc.list_flatten(column).to_numpy() for column in table.columns)
    bounds = lengths_to_offsets(pc.list_value_length(table["tags"]).to_numpy())
    feature_matrix = features.reshape(-1, len(SHAPE_CARDINALITIES) + 1).T
    return fit_tagger(feature_matrix, tags, bounds, l2, iterations)


def find_secrets(
    docs: DataFrame, tagger: SecretTagger, whole_matches: bool = False
) -> DataFrame:
    """Add a ``spans`` column with the ``(kind, start, end)`` of each secret in the full ``text``.

    Offsets are in code points and ``end`` is exclusive. Every pattern match is reported, with kind
    ``assign``, ``access`` or ``hex``. Tagger spans that no match covers are added with kind ``crf``.
    Spans are sorted by start, then by kind in the order above. Very long texts are tagged in chunks
    with identical results, and memory use scales with the longest token.

    An assignment's span covers its value. With ``whole_matches`` it starts at the name instead.

    Null or empty text has no spans. Rows are processed independently, including duplicates. Other
    columns are preserved, but an existing ``spans`` is overwritten. Empty input gives empty output.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    return with_text_results(
        docs,
        SPANS_SCHEMA,
        lambda texts: list(zip(_spans(texts, broadcast_tagger.value, whole_matches))),
    )


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each span of ``text`` detected by ``find_secrets`` with ``mask``.

    Null text, text without secrets and all other columns are left unchanged.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    redacted_col = unique_column_name(docs, "redacted")

    def redact_batch(texts: list[str]) -> list[tuple]:
        texts_with_spans = zip(texts, _spans(texts, broadcast_tagger.value))
        return [
            (_mask_spans(text, spans, mask) if spans else None,)
            for text, spans in texts_with_spans
        ]

    scanned_df = with_text_results(docs, f"{redacted_col} string", redact_batch)
    return scanned_df.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _spans(
    texts: list[str], tagger: SecretTagger, whole_matches: bool = False
) -> Iterator[list[tuple[str, int, int]]]:
    for text, tagger_spans in zip(texts, tagger.spans(texts)):
        pattern_spans = find_pattern_spans(text, whole_matches)
        starts = [start for _, start, _ in pattern_spans]
        max_ends = list(
            accumulate((end for _, _, end in pattern_spans), max, initial=0)
        )
        extra_spans = [
            (TAGGER_SPAN_KIND, a, b)
            for a, b in tagger_spans
            if max_ends[bisect_right(starts, a)] < b
        ]
        yield sorted(pattern_spans + extra_spans, key=lambda span: span[1])


def _mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the token windows around each secret and around each text's hard negatives."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            excerpts = []
            for text, secrets in zip(texts, batch["secrets"][row_slice].to_pylist()):
                excerpts += _extract_text_excerpts(
                    text, [(s["start"], s["end"]) for s in secrets or []]
                )
            if excerpts:
                yield pa.record_batch(list(zip(*excerpts)), ["features", "tags"])


def _extract_text_excerpts(
    text: str, secrets: list[tuple[int, int]]
) -> Iterator[tuple]:
    tokens = tokenize_texts([text])
    features = np.array(extract_token_features(tokens))
    tags = tag_tokens(tokens, secrets)
    if not len(tags):
        return
    adjacency_counts = np.convolve(features[TOUCHES_PREVIOUS], np.ones(EXCERPT_RADIUS))[
        : len(tags)
    ]
    signals = (tokens.lengths, features[WILDEST], adjacency_counts)
    hard_negatives = {(signal * (tags < BEGIN)).argmax() for signal in signals}
    for center in hard_negatives.union(np.flatnonzero(tags == BEGIN)):
        window = slice(max(center - EXCERPT_RADIUS, 0), center + EXCERPT_RADIUS + 1)
        window_tags = tags[window].copy()
        window_tags[0] = min(window_tags[0], BEGIN)
        yield features[:, window].T.ravel(), window_tags
