"""Document quality classifier trained on pairwise preferences.

In the Bradley-Terry model each document has a strength, and a is preferred to b with probability
sigmoid(strength(a) - strength(b)). Here strength is a linear function of text features only, so
fitting is logistic regression on feature differences. Preferences define a ranking but no absolute
threshold, so the decision boundary is a quantile of the strengths across the whole corpus.

    ranker = fit_to_preferences(docs, preferences)
    corpus = rank_corpus(docs.withColumn("strength", strength(ranker)))
    scored = corpus.classify(reject_share=0.2)
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, floor, xxhash64

from loadcast.llm.quality_features import FEATURES, extract_text_features
from loadcast.llm.support import arrays
from loadcast.storage.workspace import materialize

# Maximum training sample size, in labelled documents per class or in preference pairs.
MAX_EXAMPLES = 20_000
RIDGE = 1e-3

_NUM_TRAINING_PAIRS = 100_000
_MAX_NEWTON_STEPS = 50
# Quantiles come from a fixed-size histogram with a strength resolution of 1 / _BINS_PER_UNIT.
_BINS_PER_UNIT = 256
_MAX_STRENGTH = 128.0


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model, centred so that the mean feature vector has strength 0."""

    weights: np.ndarray
    centre: np.ndarray

    def strengths(self, features: np.ndarray) -> np.ndarray:
        # Avoid a matrix product so that a row's rounding does not depend on its batch.
        raw_strengths = ((features - self.centre) * self.weights).sum(axis=1)
        return np.clip(raw_strengths, -_MAX_STRENGTH, _MAX_STRENGTH)


@dataclass(frozen=True)
class Examples:
    """Feature matrices for a bounded sample of documents labelled good and bad."""

    good: np.ndarray
    bad: np.ndarray


@dataclass(frozen=True)
class RankedCorpus:
    """Materialized rows and a histogram of their `strength`, with bins in ascending order."""

    rows: DataFrame
    bins: np.ndarray
    counts: np.ndarray

    def share_below(self, strength: float) -> float:
        """Return the fraction of rows below `strength`, accurate to one bin width."""
        is_below = self.bins + 0.5 < strength * _BINS_PER_UNIT
        return float(self.counts[is_below].sum() / max(self.counts.sum(), 1))

    def quantile(self, share: float) -> float:
        """Return the strength midway between the lowest `share` of rows and the rest.

        Ties at the boundary all fall above it, so the fraction below never exceeds `share`.
        """
        if not 0 <= share <= 1:
            raise ValueError(f"a share lies between 0 and 1, not at {share}")
        if not self.bins.size:
            return 0.0
        n_below = np.searchsorted(
            np.cumsum(self.counts) / self.counts.sum(), share, "right"
        )
        padded_bins = np.concatenate([self.bins[:1] - 1, self.bins, self.bins[-1:] + 1])
        return (
            float(padded_bins[n_below] + 1 + padded_bins[n_below + 1])
            / 2
            / _BINS_PER_UNIT
        )

    def classify(self, reject_share: float) -> DataFrame:
        """Add `score` and `predicted` (0 for the lowest `reject_share` of rows, otherwise 1).

        The score is the probability of being preferred to a document exactly at that quantile.
        """
        score = 1 / (1 + exp(self.quantile(reject_share) - col("strength")))
        return self.rows.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Examples:
    """Sample up to `max_examples` documents of each class from `labels` (`doc_id`, `quality`).

    Labels other than 0 and 1, and labels with no matching document, are ignored.
    """
    valid = labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    valid = materialize(valid.join(docs.select("doc_id").distinct(), "doc_id", "semi"))
    good, bad = (
        _sample_by_hash(valid.filter(valid.quality == q), max_examples) for q in (1, 0)
    )
    ids = [sample["doc_id"].to_numpy() for sample in (good, bad)]
    return Examples(*_collect_features(docs, *ids))


def fit_to_examples(examples: Examples, ridge: float = RIDGE) -> Ranker:
    """Fit a ranker on random (good, bad) pairs. If either class is empty, all texts tie."""
    if not (len(examples.good) and len(examples.bad)):
        return _fit(examples.good[:0], examples.bad[:0], ridge)
    rng = np.random.default_rng(0)
    samples = (
        rng.choice(pool, _NUM_TRAINING_PAIRS) for pool in (examples.good, examples.bad)
    )
    return _fit(*samples, ridge)


def fit_to_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_EXAMPLES,
    ridge: float = RIDGE,
) -> Ranker:
    """Fit a ranker on up to `max_pairs` (`winner_id`, `loser_id`) pairs with both ids in `docs`."""
    pairs = preferences.select("winner_id", "loser_id")
    for id_col in ("winner_id", "loser_id"):
        pairs = pairs.join(
            docs.selectExpr(f"doc_id AS {id_col}").distinct(), id_col, "semi"
        )
    sample = _sample_by_hash(pairs, max_pairs)
    ids = [sample[id_col].to_numpy() for id_col in ("winner_id", "loser_id")]
    return _fit(*_collect_features(docs, *ids), ridge)


def strength(ranker: Ranker) -> Column:
    """Compute the strength of `text`. The result is deterministic and finite, even for nulls."""

    @arrow_udf("double")
    def text_strength(texts: pa.Array) -> pa.Array:
        return pa.array(ranker.strengths(extract_text_features(texts)))

    return text_strength("text")


def rank_corpus(df: DataFrame) -> RankedCorpus:
    """Materialize `df` and build a histogram of its `strength` column."""
    materialized = materialize(df)
    counts = materialized.groupBy(
        floor(col("strength") * _BINS_PER_UNIT).alias("bin")
    ).count()
    histogram = counts.toArrow().sort_by("bin")
    return RankedCorpus(
        materialized, histogram["bin"].to_numpy(), histogram["count"].to_numpy()
    )


def find_reject_quantile(
    corpus: RankedCorpus, ranker: Ranker, examples: Examples
) -> float:
    """Find the corpus quantile that misclassifies the fewest examples.

    Ties are broken by the widest margin. Unlike the fraction of bad labels, the result stays valid
    when the corpus is cleaner than the labelled subset. If either class is empty, returns 0 so that
    nothing is rejected.
    """
    good, bad = (
        np.sort(ranker.strengths(features))
        for features in (examples.good, examples.bad)
    )
    strengths = np.union1d(good, bad)
    if not (good.size and bad.size and strengths.size > 1):
        return 0.0
    thresholds = (strengths[:-1] + strengths[1:]) / 2
    errors = (
        np.searchsorted(good, thresholds) + bad.size - np.searchsorted(bad, thresholds)
    )
    return corpus.share_below(thresholds[np.lexsort((-np.diff(strengths), errors))[0]])


def _sample_by_hash(df: DataFrame, limit: int) -> pa.Table:
    return df.orderBy(xxhash64(*df.columns), *df.columns).limit(limit).toArrow()


def _feature_column() -> Column:
    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(FEATURES)
        return arrays.to_lists(extract_text_features(texts).ravel(), offsets)

    return extract_features("text")


def _collect_features(docs: DataFrame, *id_lists: np.ndarray) -> list[np.ndarray]:
    """Collect a feature matrix for each bounded list of ids, deduplicating documents by id."""
    id_table = pa.table(
        {"doc_id": np.unique(np.concatenate(id_lists)).astype(np.int64)}
    )
    sample = docs.join(
        broadcast(docs.sparkSession.createDataFrame(id_table)), "doc_id", "semi"
    )
    features_df = sample.select("doc_id", _feature_column().alias("features"))
    collected = (
        features_df.groupBy("doc_id").agg(F.min("features").alias("features")).toArrow()
    )
    collected = collected.sort_by("doc_id")
    features = arrays.to_matrix(collected["features"], len(FEATURES))
    return [
        features[np.searchsorted(collected["doc_id"].to_numpy(), ids)]
        for ids in id_lists
    ]


def _fit(winners: np.ndarray, losers: np.ndarray, ridge: float) -> Ranker:
    """Minimise mean log(1 + exp(-w @ (winner - loser))) plus an L2 penalty by Newton's method."""
    weights = np.zeros(len(FEATURES))
    if not len(winners):
        return Ranker(weights, weights)
    features = np.concatenate([winners, losers])
    # Floor the scale so that a low-variance feature cannot dominate out of sample.
    scale = np.maximum(features.std(axis=0), 0.05)
    differences = (winners - losers) / scale
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = ridge * weights - differences.T @ error_prob / len(error_prob)
        hessian = (
            (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / len(error_prob)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return Ranker(weights / scale, features.mean(axis=0))
