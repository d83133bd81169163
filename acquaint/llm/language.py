"""Language identification with span-level labels for mixed-language text.

A word's script restricts its candidate languages, which are then scored by character n-grams.
Viterbi decoding, with a penalty for each language switch, segments the text into spans.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.llm.chains import StepFunction, viterbi, viterbi_chunked
from acquaint.llm.expressions import unique_column_name, sanitize_text
from acquaint.llm.tasks import (
    CHUNK_BYTES,
    prepare_workers,
    iter_text_chunks,
    with_text_results,
)
from acquaint.llm.training import uniform_hash
from acquaint.llm.words import (
    GOLDEN_GAMMA,
    WordSpans,
    lengths_to_offsets,
    all_characters,
    chunk_at_word_boundaries,
    lower_case,
    positions_in_segments,
    concat_ranges,
    split_words,
)

UNKNOWN_LANGUAGE = "und"

RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"

# Unicode blocks per script. All other letters fall into one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x2FA1F)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.01
EXCLUDED_SCORE = -1e4

NGRAM_ORDERS = 4
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS

# Interpolation weight of the cross-language average in each language's n-gram frequencies.
SMOOTHING = 0.02

# Cap on one word's penalty against a candidate language, so a lone name cannot start a new span.
WORD_EVIDENCE = 8.0
SWITCH_PENALTY = 10.0

# At one float per bucket and language, a model with this many languages takes 128 MiB.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """N-gram ``weights[bucket, language]`` and a ``candidates[script, language]`` mask.

    Languages are ordered by descending training row count.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    candidates: np.ndarray

    @property
    def chunk_bytes(self) -> int:
        """The amount of text to label per chunk, chosen to bound the word score matrix size."""
        return 32 * CHUNK_BYTES // max(len(self.languages), 16)


def train_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 5_000,
    most_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train on n-gram and script counts from about ``texts_per_language`` texts per ``lang``.

    Rows with a null ``text`` or ``lang`` are skipped and the sample is deduplicated. Input with no
    labelled words yields a model with no languages. The model is broadcast, at 0.5 MiB per
    language, so exceeding ``most_languages`` labels raises ``ValueError`` rather than dropping any.
    """
    require_positive(
        texts_per_language=texts_per_language, most_languages=most_languages
    )
    prepare_workers(labelled_df.sparkSession)
    texts_df = labelled_df.select(F.col("lang").cast("string"), sanitize_text()).where(
        "lang IS NOT NULL"
    )
    lang_counts = (
        texts_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(most_languages + 1)
    )
    if len(lang_counts) > most_languages:
        raise ValueError(
            f"there are over {most_languages} languages; raise most_languages"
        )
    languages = [row["lang"] for row in lang_counts]

    lang_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    row_count = F.get(
        F.lit([row["count"] for row in lang_counts]).cast("array<long>"), lang_idx
    )
    sample_df = texts_df.where(
        uniform_hash("text") * row_count < texts_per_language
    ).distinct()
    count_table = (
        sample_df.select(lang_idx.alias("language"), "text")
        .mapInArrow(_count_features, "language int, cell long, n double")
        .groupBy("language", "cell")
        .agg(F.expr("sum(n) AS n"))
        .toArrow()
    )
    counts = np.zeros((NUM_BUCKETS + NUM_SCRIPTS, len(languages)), np.float32)
    counts[count_table["cell"].to_numpy(), count_table["language"].to_numpy()] = (
        count_table["n"].to_numpy()
    )
    return _estimate_model(languages, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and labelled ``spans`` columns computed from the full ``text``.

    Span offsets are in code points, end-exclusive. ``lang_pred`` is the language with the most
    words, and ``score`` is its fraction of the words times its probability given those words. Ties
    go to the language with more training rows. Words in a script that no language uses join the
    surrounding span but count towards no language, so a text of only such words scores 0. Very long
    texts are decoded in chunks with identical results; memory use scales with the longest word.

    A text that is null or has no letters gets ``und``, score 0 and no spans, as does every text if
    the model has no languages. Rows are labelled independently, including duplicates. Other columns
    pass through unless a result column overwrites them. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_results(
        docs,
        RESULT_SCHEMA,
        lambda texts: _label_texts(texts, broadcast_model.value, switch_penalty),
        model.chunk_bytes,
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that ``identify_languages`` assigns a language with at least ``min_score``.

    If the model has no languages, only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    keep_col = unique_column_name(docs, "is_kept")

    def compute_keep_flags(texts: list[str]) -> list[tuple]:
        labels = _label_texts(texts, broadcast_model.value, SWITCH_PENALTY)
        return [(bool(spans and score >= min_score),) for _, score, spans in labels]

    flagged_df = with_text_results(
        docs, f"{keep_col} boolean", compute_keep_flags, model.chunk_bytes
    )
    return flagged_df.where(keep_col).drop(keep_col)


def _label_texts(texts: list[str], model: LanguageModel, penalty: float) -> list[tuple]:
    results = [(UNKNOWN_LANGUAGE, 0.0, [])] * len(texts)
    rows_with_letters = [
        row for row, text in enumerate(texts) if any(map(str.isalpha, text))
    ]
    if not model.languages:
        return results
    short_texts = {
        row: texts[row]
        for row in rows_with_letters
        if len(texts[row]) <= model.chunk_bytes
    }
    batch_results = dict(
        zip(short_texts, _label_batch(list(short_texts.values()), model, penalty))
    )
    for row in rows_with_letters:
        results[row] = batch_results.get(row) or _label_chunked(
            texts[row], model, penalty
        )
    return results


def _label_batch(
    texts: list[str], model: LanguageModel, penalty: float
) -> Iterator[tuple]:
    words = split_words(texts, _build_script_table())
    scores, has_known_script = _score_words(words, model)
    states = viterbi(scores, words.bounds, *_build_transitions(model, penalty))
    for spans in _spans(words, scores, has_known_script, states):
        accumulator = _SpanAccumulator(model)
        accumulator.prepend(spans)
        yield accumulator.verdict()


def _label_chunked(text: str, model: LanguageModel, penalty: float) -> tuple:
    def score_chunk(chunk: slice) -> tuple[np.ndarray, tuple]:
        words = split_words([text[chunk]], _build_script_table())
        scores, has_known_script = _score_words(words, model)
        return scores, (words, scores, has_known_script)

    chunks = chunk_at_word_boundaries(text, _build_script_table(), model.chunk_bytes)
    accumulator = _SpanAccumulator(model)
    for chunk, scored_words, states in viterbi_chunked(
        chunks, score_chunk, *_build_transitions(model, penalty)
    ):
        [spans] = _spans(*scored_words, states)
        accumulator.prepend(spans, chunk.start)
    return accumulator.verdict()


def _build_transitions(
    model: LanguageModel, penalty: float
) -> tuple[np.ndarray, StepFunction]:
    """Return the transition matrix and a Viterbi step that is linear in the number of languages."""
    return (
        penalty * (np.eye(len(model.languages)) - 1),
        lambda path_scores: np.maximum(
            path_scores, path_scores.max(axis=1, keepdims=True) - penalty
        ),
    )


class _Span(NamedTuple):
    """A run of words in one language.

    ``votes`` counts the words in a known script, and ``evidence`` sums the word scores per language.
    """

    start: int
    end: int
    language: int
    words: int
    votes: int
    evidence: np.ndarray


def _spans(
    words: WordSpans,
    scores: np.ndarray,
    has_known_script: np.ndarray,
    states: np.ndarray,
) -> list[list[_Span]]:
    """Group each text's words into spans of consecutive words with the same decoded language."""
    text_idx = words.owners
    first_words = np.flatnonzero(
        np.diff(states, prepend=-1) | np.diff(text_idx, prepend=-1)
    )
    sizes = np.diff(first_words, append=len(states))
    text_offsets = words.origins[text_idx[first_words]]
    starts = words.starts[first_words] - text_offsets
    ends = words.ends[first_words + sizes - 1] - text_offsets
    votes = np.add.reduceat(has_known_script, first_words, dtype=np.int64)
    evidence = np.add.reduceat(scores, first_words, dtype=np.float64)
    span_fields = np.array([starts, ends, states[first_words], sizes, votes]).tolist()
    spans = list(map(_Span, *span_fields, evidence))
    return [
        spans[start:end]
        for start, end in pairwise(np.searchsorted(first_words, words.bounds))
    ]


class _SpanAccumulator:
    """Accumulates one text's spans and per-language totals, from the end of the text backwards."""

    def __init__(self, model: LanguageModel):
        self._names = model.languages
        self._spans = []
        self._words = 0
        self._votes = defaultdict(int)
        self._evidence = defaultdict(float)

    def prepend(self, spans: list[_Span], offset: int = 0) -> None:
        """Prepend the spans of the chunk at ``offset``, merging adjacent same-language spans."""
        for span in reversed(spans):
            lang = self._names[span.language]
            end = offset + span.end
            if self._spans and self._spans[-1][2] == lang:
                _, end, _ = self._spans.pop()
            self._spans.append((offset + span.start, end, lang))
            self._words += span.words
            self._votes[span.language] += span.votes
            self._evidence[span.language] += span.evidence

    def verdict(self) -> tuple:
        """Return the prediction as a row matching ``RESULT_SCHEMA``."""
        top_lang = max(sorted(self._votes), key=self._votes.get)
        logits = self._evidence[top_lang]
        word_share = self._votes[top_lang] / self._words
        probability = np.exp(logits[top_lang] - np.logaddexp.reduce(logits))
        return self._names[top_lang], probability * word_share, self._spans[::-1]


def _score_words(
    words: WordSpans, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's per-language scores (best is 0) and whether any language uses its script."""
    unique_idx, inverse_idx = _deduplicate_words(words)
    ngrams, offsets = _hash_ngrams(words, unique_idx)
    position_scores = sum(model.weights.take(buckets, axis=0) for buckets in ngrams)
    scores = np.add.reduceat(position_scores, offsets[:-1]) / NGRAM_ORDERS

    candidates = model.candidates[
        _build_script_table()[words.codes[words.starts[unique_idx]]]
    ]
    has_known_script = candidates.any(axis=1)
    scores -= scores.max(
        axis=1, keepdims=True, where=candidates, initial=scores.min(initial=0)
    )
    scores = np.where(candidates, np.maximum(scores, -WORD_EVIDENCE), EXCLUDED_SCORE)
    scores[~has_known_script] = 0
    return scores.take(inverse_idx, axis=0), has_known_script.take(inverse_idx)


def _deduplicate_words(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence per distinct word (ignoring case) and the inverse index."""
    inverse_idx, unique_hashes = pd.factorize(words.hashes(lower_case()))
    unique_idx = np.empty(len(unique_hashes), np.int64)
    unique_idx[inverse_idx] = np.arange(len(inverse_idx))
    return unique_idx, inverse_idx


def _hash_ngrams(
    words: WordSpans, word_idx: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, per order, the bucket of the n-gram ending at each position of the selected words.

    Each word is left-padded and has one position per letter plus an end-of-word marker. Also
    returns each word's offsets into these positions.
    """
    lengths = words.lengths[word_idx] + 1
    letters = lower_case()[
        words.codes[concat_ranges(words.starts[word_idx], lengths)]
    ].astype(np.uint64)
    offsets = lengths_to_offsets(lengths)
    positions = positions_in_segments(lengths)
    letters[offsets[1:] - 1] = ord(" ")
    hashes = np.ones(len(letters), np.uint64)
    ngrams = []
    for lag in range(NGRAM_ORDERS):
        hashes = (hashes + np.roll(letters, lag) * (positions >= lag)) * GOLDEN_GAMMA
        ngrams.append((hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64))
    return ngrams, offsets


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's features per language; ``cell`` indexes n-gram buckets, then scripts."""
    totals = defaultdict(lambda: np.zeros(NUM_BUCKETS + NUM_SCRIPTS))
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            for _, texts in iter_text_chunks(
                batch["text"].filter(languages == language)
            ):
                words = split_words(texts, _build_script_table())
                unique_idx, inverse_idx = _deduplicate_words(words)
                ngrams, offsets = _hash_ngrams(words, unique_idx)
                frequencies = np.repeat(np.bincount(inverse_idx), np.diff(offsets))
                for buckets in ngrams:
                    totals[language][:NUM_BUCKETS] += np.bincount(
                        buckets, frequencies, NUM_BUCKETS
                    )
                scripts = _build_script_table()[words.codes[words.starts]]
                totals[language][NUM_BUCKETS:] += np.bincount(
                    scripts, minlength=NUM_SCRIPTS
                )
    for language, counts in totals.items():
        feature_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(feature_idx), language),
                "cell": feature_idx,
                "n": counts[feature_idx],
            }
        )


def _estimate_model(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """Weight each n-gram by the smoothed log ratio of its frequency to the cross-language mean."""
    observed_idx = np.flatnonzero(counts.any(axis=0))
    ngram_freqs, script_freqs = (
        part / part.sum(axis=0)
        for part in np.split(counts[:, observed_idx], [NUM_BUCKETS])
    )
    mean_freqs = ngram_freqs.sum(axis=1, keepdims=True) / max(len(observed_idx), 1)
    ratios = np.divide(
        ngram_freqs, mean_freqs, out=np.ones_like(ngram_freqs), where=mean_freqs > 0
    )
    return LanguageModel(
        tuple(languages[lang_idx] for lang_idx in observed_idx),
        np.ascontiguousarray(np.log((1 - SMOOTHING) * ratios + SMOOTHING)),
        script_freqs >= MIN_SCRIPT_SHARE,
    )


@cache
def _build_script_table() -> np.ndarray:
    """Map letters and each script's combining marks to a script id, and other code points to 0."""
    table = np.char.isalpha(all_characters()) * np.uint8(NUM_SCRIPTS - 1)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            code_points = range(first, last + 1)
            table[
                [
                    code
                    for code in code_points
                    if unicodedata.category(chr(code))[0] in "LM"
                ]
            ] = script_id
    return table
