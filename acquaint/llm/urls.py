"""URL filtering with hand-written rules, falling back to a classifier for unmatched URLs.

The classifier is a logistic regression on hashed character n-grams of host and path. Parsing,
features, gradients and scoring are all DataFrame expressions, so no Python runs on executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.llm.expressions import ascii_lower, let, sanitize_text, with_struct_fields
from acquaint.llm.training import bounded_sample, minimize
from acquaint.plans.lineage import Workspace, observed, spool

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)

EXAMPLES_PER_TASK = 2_500


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches the host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL with this host and path is blocked."""
        features = _hashed_ngram_features(host, path, len(self.weights) - 1)
        return _sigmoid(let(features, lambda indices: _margin(indices, self.weights)))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if ``url`` is null or has no ``://``.
    Ties between matching rules of equal length are broken by their order in ``rules``.
    """
    url = sanitize_text("url")
    url_parts = F.struct(
        ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    no_match = F.expr("struct(string(NULL) AS rule, string(NULL) AS verdict)")
    return with_struct_fields(
        with_struct_fields(pages, url_parts), F.coalesce(*rule_matches, no_match)
    )


def train_url_model(
    labelled: DataFrame,
    sample_size: int = 10_000,
    buckets: int = 1 << 14,
    l2: float = 3e-6,
    iterations: int = 20,
) -> UrlModel:
    """Train the classifier on up to roughly ``sample_size`` rows of ``(url, verdict)``.

    Rows whose verdict is neither ``allow`` nor ``block`` are skipped, and duplicates count once.
    Class weights are balanced, so both classes contribute equally to the loss. With no training
    examples, all weights are 0 and the model allows every URL.
    """
    require_positive(sample_size=sample_size, buckets=buckets, iterations=iterations)
    valid_rows = labelled.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "url", (F.col("verdict") == BLOCK).cast("double").alias("label")
    )
    sample = bounded_sample(valid_rows, sample_size).repartition(
        -(-sample_size // EXAMPLES_PER_TASK)
    )
    features = _hashed_ngram_features(F.col("host"), F.col("path"), buckets).alias(
        "features"
    )
    with Workspace():
        featurized = apply_rules(sample, []).select("label", features)
        examples, metrics = observed(
            featurized, spool, rows="count(*)", blocked="count_if(label = 1)"
        )
        class_counts = max(metrics["blocked"], 1), max(
            metrics["rows"] - metrics["blocked"], 1
        )
        weighted = examples.selectExpr(
            "*", "0.5D / if(label = 1, {}, {}) AS share".format(*class_counts)
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _compute_loss_and_gradient(weighted, weights)
            return loss + l2 / 2 * (weights**2).sum(), gradient + l2 * weights

        return UrlModel(
            minimize(objective, np.zeros(buckets + 1), iterations, tolerance=0.001)
        )


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run ``apply_rules``, add the model ``score`` and block unmatched URLs above ``threshold``.

    Null or malformed URLs are scored with an empty host and path, and long URLs are not truncated.
    Rows, including duplicates, are classified independently without a shuffle. Empty input gives
    empty output. Other columns pass through unless an output column has the same name.
    """
    score = model.block_probability(F.col("host"), F.col("path")).alias("score")
    predicted_verdict = F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    scored = with_struct_fields(apply_rules(pages, rules), F.struct(score))
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _hashed_ngram_features(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of the host and path n-grams, using boundary markers."""

    def hash_ngrams(part_name: str, text: Column, length: int) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(part_name), ngram), buckets)
        )

    parts = {"host": host, "path": path}
    return F.array_distinct(
        F.concat(
            *(
                hash_ngrams(*part, length)
                for part in parts.items()
                for length in NGRAM_LENGTHS
            )
        )
    )


def _feature_value(features: Column) -> Column:
    """Return the per-feature value that gives long and short URLs the same L2 norm."""
    return 1 / F.sqrt(F.greatest(F.size(features), F.lit(1)))


def _margin(features: Column, weights: np.ndarray) -> Column:
    # One string, constant-folded into an array, is far cheaper than a literal per weight.
    weight_array = F.split(F.lit(" ".join(f"{w:.7g}" for w in weights[:-1])), " ").cast(
        "array<double>"
    )
    total = F.aggregate(
        features, F.lit(0.0), lambda acc, bucket: acc + F.get(weight_array, bucket)
    )
    return total * _feature_value(features) + float(weights[-1])


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _compute_loss_and_gradient(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the log loss and its gradient in one aggregation that returns a row per weight."""
    intercept_slot = len(weights) - 1
    loss_slot = len(weights)
    margin = F.col("margin")
    label = F.col("label")
    features = F.col("features")
    error = _sigmoid(margin) - label
    log_loss = (
        F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0)) - label * margin
    )
    term = (
        F.when(F.col("slot") == loss_slot, log_loss)
        .when(F.col("slot") == intercept_slot, error)
        .otherwise(error * F.col("value"))
    )
    slots = F.explode(F.concat(features, F.lit([intercept_slot, loss_slot]))).alias(
        "slot"
    )
    scored = examples.select(
        "*",
        _margin(features, weights).alias("margin"),
        _feature_value(features).alias("value"),
    )
    sums = np.zeros(len(weights) + 1)
    totals = scored.select("*", slots).groupBy("slot").agg(F.sum(term * F.col("share")))
    for slot, total in totals.coalesce(1).collect():
        sums[slot] = total
    return sums[loss_slot], sums[:loss_slot]
