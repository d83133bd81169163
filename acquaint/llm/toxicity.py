"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no non-toxic examples.

Unlabelled texts serve as the negative class, with their risk corrected for the known fraction
of toxic texts among them (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive, require_share
from acquaint.llm.expressions import sanitize_text
from acquaint.llm.tasks import with_text_results
from acquaint.llm.training import bounded_sample
from acquaint.llm.words import (
    alphanumerics,
    lengths_to_offsets,
    lower_case,
    mix64,
    offsets_to_segment_ids,
    shingle_hashes,
    unique_per_segment,
    split_words,
)
from acquaint.plans.lineage import observed, spool
from acquaint.plans.sizes import measure

# Each word yields two terms: the word and its stem, a prefix of this many characters. A stem that
# recurs in a different word of the same text becomes a separate term.
STEM_LENGTH = 5

# Training texts are deduplicated by minimum shingle hash, as matches are mostly near-duplicates.
DEDUP_SHINGLE_WORDS = 5

# Minimum log-likelihood ratio for selecting a term that is overrepresented in toxic texts.
MIN_TERM_EVIDENCE = 4.0

# The standard Adam decay rates (Kingma and Ba, 2015), and the learning rate.
MOMENTUM_DECAY = 0.9
VARIANCE_DECAY = 0.999
LEARNING_RATE = 0.2
TRAINING_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: a text's log-odds are ``bias`` plus the weights of its hashed ``terms``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class SparseExamples:
    """Binary features in COO format: example ``rows[i]`` has feature ``columns[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    is_positive: np.ndarray
    n_features: int


def train_toxicity_model(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    toxic_sample_size: int = 5_000,
    unlabelled_sample_size: int = 20_000,
    features: int = 4_096,
    classifiers: int = 5,
) -> ToxicityModel:
    """Train and average ``classifiers`` bootstrapped linear models on the top ``features`` terms.

    Both DataFrames need a ``text`` column and are downsampled to roughly the given sample sizes.
    ``prior`` is the fraction of toxic texts in ``unlabelled_df``. Null texts are treated as empty
    and duplicates are removed. If either input is empty, the model always predicts the prior.
    """
    require_share(prior=prior)
    require_positive(features=features, classifiers=classifiers)
    sample_df, counts = observed(
        _sample_training_texts(toxic_df, toxic_sample_size, True).union(
            _sample_training_texts(unlabelled_df, unlabelled_sample_size, False)
        ),
        spool,
        toxic="count_if(is_toxic)",
        unlabelled="count_if(NOT is_toxic)",
    )
    if not (counts["toxic"] and counts["unlabelled"] and 0 < prior < 1):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), _logit(prior))

    terms = _select_terms(
        sample_df, counts["toxic"] / counts["unlabelled"], prior, features
    )
    examples = _collect_examples(sample_df, terms)
    bootstrap_weights = np.random.default_rng(0).exponential(
        size=(classifiers, len(examples.is_positive))
    )
    params = np.mean(
        [
            fit_positive_unlabelled(examples, prior, weights)
            for weights in bootstrap_weights
        ],
        axis=0,
    )
    return ToxicityModel(terms, params[:-1], float(params[-1]))


def train_from_labels(
    docs: DataFrame, labels: DataFrame, toxic_sample_size: int = 5_000
) -> ToxicityModel:
    """Train on ``(doc_id, text)`` documents, given ``(doc_id, toxic)`` labels for a random subset.

    About ``toxic_sample_size`` documents labelled 1 are the positives. Labels of 0 are only used to
    estimate the prior, and other values are ignored. With no labels, every text scores 0.
    """
    prior = labels.where("toxic IN (0, 1)").agg(F.avg("toxic")).first()[0] or 0.0
    toxic_ids_df = bounded_sample(
        labels.where("toxic = 1").select("doc_id"), toxic_sample_size
    )
    toxic_df = docs.join(measure(toxic_ids_df, spool).join_side, "doc_id", "left_semi")
    return train_toxicity_model(toxic_df, docs, prior, toxic_sample_size)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append a toxicity ``score`` between 0 and 1, computed over the full ``text``.

    Null or empty texts have no terms and get the model's minimum score. Rows are scored
    independently, including duplicates. Other columns pass through, but an existing ``score`` is
    overwritten. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: list[str]) -> list[tuple]:
        terms = broadcast_model.value.terms
        weights = broadcast_model.value.weights
        weight_sums = [
            weights[indices].sum() for indices in _extract_features(texts, terms)
        ]
        return list(zip(_sigmoid(broadcast_model.value.bias + np.array(weight_sums))))

    return with_text_results(docs, "score double", score_texts)


def fit_positive_unlabelled(
    examples: SparseExamples,
    prior: float,
    sample_weights: np.ndarray,
    l1_penalty: float = 0.003,
) -> np.ndarray:
    """Minimise the non-negative PU risk with sigmoid loss; return the weights followed by the bias.

    The negative-class risk is estimated as the risk on unlabelled examples minus ``prior`` times
    the risk on positives. An estimate below zero indicates overfitting, so that step increases it
    instead. ``sample_weights`` has one weight per example. Feature weights are constrained to be
    non-negative, since no word makes an insult harmless. ``l1_penalty`` is the cost per unit of
    feature weight, relative to the loss of one positive example.
    """
    positive_weights = sample_weights * examples.is_positive
    unlabelled_weights = sample_weights * ~examples.is_positive
    positive_weights = prior * positive_weights / positive_weights.sum()
    unlabelled_weights = unlabelled_weights / unlabelled_weights.sum()
    negative_weights = unlabelled_weights - positive_weights
    mean_positive_weight = prior / examples.is_positive.sum()

    # Initialise so that any one feature gives even odds, matching the feature selection criterion.
    params = np.append(np.full(examples.n_features, abs(_logit(prior))), _logit(prior))
    momentum, variance = np.zeros_like(params), 0.0
    for step in range(1, TRAINING_STEPS + 1):
        logits = params[-1] + np.bincount(
            examples.rows, params[examples.columns], len(sample_weights)
        )
        probs = _sigmoid(logits)
        is_overfit = (negative_weights * probs).sum() < 0
        logit_grads = (
            (-negative_weights if is_overfit else negative_weights - positive_weights)
            * probs
            * (1 - probs)
        )
        feature_grads = np.bincount(
            examples.columns, logit_grads[examples.rows], examples.n_features
        )
        gradient = np.append(
            feature_grads + l1_penalty * mean_positive_weight, logit_grads.sum()
        )

        momentum += (1 - MOMENTUM_DECAY) * (gradient - momentum)
        variance += (1 - VARIANCE_DECAY) * (gradient**2 - variance)
        denominator = (
            np.sqrt(variance / (1 - VARIANCE_DECAY**step)) + mean_positive_weight
        )
        params -= LEARNING_RATE * momentum / (1 - MOMENTUM_DECAY**step) / denominator
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _sample_training_texts(df: DataFrame, size: int, is_toxic: bool) -> DataFrame:
    """Return a sample of ``(is_toxic, text)`` rows with one text per near-duplicate group."""

    def compute_dedup_keys(texts: list[str]) -> list[tuple]:
        words = split_words(texts, alphanumerics())
        shingles = shingle_hashes(
            words.hashes(lower_case()), words.bounds, DEDUP_SHINGLE_WORDS
        )
        return [
            (hashes[:1].view(np.int64),) for hashes in unique_per_segment(*shingles)
        ]

    sample_df = bounded_sample(df.select(sanitize_text()), size)
    grouped = with_text_results(
        sample_df, "family array<long>", compute_dedup_keys
    ).groupBy("family")
    deduplicated_df = grouped.agg(F.expr("min(text) AS text"))
    return deduplicated_df.select(F.lit(is_toxic).alias("is_toxic"), "text")


def _select_terms(
    sample_df: DataFrame, size_ratio: float, prior: float, max_terms: int
) -> np.ndarray:
    """Select terms with P(toxic | term) above 0.5, ranked by log-likelihood ratio."""

    def extract_distinct_terms(texts: list[str]) -> list[tuple]:
        return list(zip(unique_per_segment(*_terms(texts))))

    llr_expr = "toxic * ln(toxic / expected) - toxic + expected"
    ranked_terms_df = (
        with_text_results(sample_df, "terms array<long>", extract_distinct_terms)
        .selectExpr("is_toxic", "explode(terms) AS term")
        .groupBy("term")
        .agg(
            F.expr("count_if(is_toxic) AS toxic"),
            F.expr(f"(count_if(NOT is_toxic) + 1) * {size_ratio}D AS expected"),
        )
        .where(f"2 * {prior}D * toxic > expected AND {llr_expr} >= {MIN_TERM_EVIDENCE}")
        .orderBy(F.expr(llr_expr).desc(), "term")
    )
    return np.array([row["term"] for row in ranked_terms_df.take(max_terms)], np.int64)


def _collect_examples(sample_df: DataFrame, terms: np.ndarray) -> SparseExamples:
    """Collect the bounded sample to the driver as feature indices, in a deterministic order."""
    table = (
        with_text_results(
            sample_df,
            "own array<int>",
            lambda texts: [*zip(_extract_features(texts, terms))],
        )
        .selectExpr("is_toxic", "xxhash64(text) AS place", "own")
        .toArrow()
        .sort_by([("is_toxic", "ascending"), ("place", "ascending")])
    )
    rows = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(table["own"]).to_numpy())
    )
    columns = pc.list_flatten(table["own"]).to_numpy()
    return SparseExamples(rows, columns, table["is_toxic"].to_numpy(), len(terms))


def _terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct words and their stems, with per-text offsets."""
    words = split_words(texts, alphanumerics())
    word_hashes = words.hashes(lower_case())
    text_keys = mix64(words.owners.view(np.uint64))
    first_indices = np.flatnonzero(~pd.Index(word_hashes + text_keys).duplicated())
    stem_hashes = ~words.hashes(lower_case(), STEM_LENGTH)[first_indices]
    stem_hashes += pd.Index(stem_hashes + text_keys[first_indices]).duplicated()
    terms = (
        np.column_stack([word_hashes[first_indices], stem_hashes])
        .ravel()
        .view(np.int64)
    )
    return terms, 2 * np.searchsorted(first_indices, words.bounds)


def _extract_features(texts: list[str], vocabulary: np.ndarray) -> list[np.ndarray]:
    """Return the ``vocabulary`` indices of the terms present in each text."""
    terms, offsets = _terms(texts)
    indices = pd.Index(vocabulary).get_indexer(terms)
    matches = np.flatnonzero(indices >= 0)
    return unique_per_segment(indices[matches], np.searchsorted(matches, offsets))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    with np.errstate(divide="ignore"):
        return float(np.log(probability) - np.log1p(-probability))
