"""Grade toxicity with a cumulative-link ordinal regression (McCullagh, 1980) on sparse text features.

A single weight vector scores each text, and ordered thresholds convert the score to a probability for each grade:
``P(grade > k) = sigmoid(score - threshold[k])``. The features are words and their stems. Weights are sparse and
non-negative, so neither text length nor benign padding can dilute the score of toxic content.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketmeter.functions.planning import once
from bucketmeter.llm.documents import unique_column_name, split_words
from bucketmeter.session import materialize

MAX_EXAMPLES = 20_000
MAX_FEATURES = 1024
STEM_LETTERS = 5
# Feature values are term frequencies, capped at this limit.
MAX_TERM_FREQUENCY = 2

_TRAINING_STEPS = 600
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ascending ``grades``, ``thresholds`` between adjacent grades, and word and stem ``weights``."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: Mapping[str, float]

    def score(self, text: Column | str) -> Column:
        """Return the weighted sum of a text's features."""
        if not self.weights:
            return F.lit(0.0)
        weight_map = F.str_to_map(
            F.lit(
                ",".join(
                    f"{feature}:{weight}" for feature, weight in self.weights.items()
                )
            )
        )
        weight_map = weight_map.cast("map<string, double>")
        return F.aggregate(
            _extract_vocabulary_features(text, self.weights),
            F.lit(0.0),
            lambda acc, feature: acc + weight_map[feature],
        )

    def exceedance(self, score: Column) -> list[Column]:
        """Return ``P(grade > k)`` for each grade ``k`` except the highest."""
        return [1 / (1 + F.exp(threshold - score)) for threshold in self.thresholds]


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    penalty: float = 0.2,
    tiers: int = 3,
) -> SeverityModel:
    """Fit a severity model on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and a numeric ``grade``, where 0 is non-toxic. Spark selects the ``max_features``
    features most strongly associated with high grades, and only those feature values are collected to the driver.
    ``penalty`` is the L1 regularization strength. If the labels are binary, the toxic examples are first binned
    into ``tiers`` equal-sized grades by their score from an initial fit.

    Labels with nulls or no matching document are ignored. Examples are deduplicated by text, keeping the highest
    grade. If there are no toxic examples, the model classifies every text as non-toxic.
    """
    valid_labels = (
        labels.select("doc_id", F.col("grade").cast("double"))
        .dropna()
        .join(docs, "doc_id", "left_semi")
    )
    ordered_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(ordered_labels.limit(max_examples)), "doc_id"
    )
    examples = materialize(texts.groupBy("text").agg(F.max("grade").alias("grade")))

    features = _select_top_features(examples, max_features)
    table = examples.select(
        "grade", _extract_vocabulary_features("text", features).alias("features")
    ).toArrow()
    grades = np.union1d([0.0], table["grade"].to_numpy())
    if len(grades) == 1:
        return SeverityModel((0.0,), (), {})
    example_features = table["features"].combine_chunks()
    feature_to_index = {name: index for index, name in enumerate(features)}
    rows = example_features.value_parent_indices().to_numpy()
    columns = np.array(
        [feature_to_index[name] for name in example_features.flatten().to_pylist()],
        np.int64,
    )
    fit = partial(
        fit_cumulative_link, rows, columns, features=len(features), penalty=penalty
    )

    levels = np.searchsorted(grades, table["grade"].to_numpy())
    weights, thresholds = fit(levels)
    if len(grades) == 2 and tiers > 1:
        scores = np.bincount(rows, weights[columns], len(levels)).round(6)
        tier = 1 + np.searchsorted(
            np.quantile(scores[levels > 0], np.arange(1, tiers) / tiers), scores
        )
        grades = np.union1d([0.0], levels * tier)
        weights, thresholds = fit(np.searchsorted(grades, levels * tier))
    nonzero_weights = {
        name: round(weight, 6)
        for name, weight in zip(features, weights.tolist())
        if weight > 0
    }
    return SeverityModel(
        tuple(grades.tolist()), tuple(thresholds.round(6).tolist()), nonzero_weights
    )


def grade_documents(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, the median ``grade``, ``toxicity`` and ``is_toxic`` for each row.

    ``toxicity`` is the probability of any grade above the lowest; a text is toxic when it is at least ``cutoff``.
    Each row is scored independently on its full text, regardless of its id. Null and empty texts have no words and
    are never toxic. Empty input returns an empty DataFrame. Extra columns are ignored.
    """
    score = F.col("score")
    grade_steps = [
        (higher - lower, prob)
        for (lower, higher), prob in zip(
            pairwise(model.grades), model.exceedance(score)
        )
    ]
    min_grade = F.lit(model.grades[0])
    return docs.select("doc_id", once(model.score("text")).alias("score")).select(
        "doc_id",
        sum((delta * prob for delta, prob in grade_steps), min_grade).alias(
            "expected_severity"
        ),
        sum(
            (delta * (prob >= 0.5).cast("int") for delta, prob in grade_steps),
            min_grade,
        ).alias("grade"),
        _toxicity_probability(model, score).alias("toxicity"),
        _is_toxic(model, score, cutoff).alias("is_toxic"),
    )


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Filter out rows that ``grade_documents`` flags as toxic, leaving the other rows and all columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, once(model.score("text")))
        .filter(~_is_toxic(model, F.col(score_col), cutoff))
        .drop(score_col)
    )


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    levels: np.ndarray,
    features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximizing the penalized likelihood with projected Adam.

    The feature matrix is in coordinate (COO) format: example ``rows[i]`` has feature ``columns[i]``. ``levels``
    holds each example's zero-based grade index. Thresholds are parameterized as the first threshold followed by
    successive gaps, so lower bounds are enough to keep them ordered.
    """
    n_thresholds = levels.max()
    lower_bounds = np.concatenate(
        [np.zeros(features), [-np.inf], np.full(n_thresholds - 1, 1e-3)]
    )
    params = np.concatenate([np.zeros(features), np.ones(n_thresholds)])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        scores = np.bincount(rows, params[columns], len(levels))
        edges = np.concatenate([[-np.inf], np.cumsum(params[features:]), [np.inf]])
        cdf_lower, cdf_upper = (
            0.5 + 0.5 * np.tanh((edges[levels + side] - scores) / 2) for side in (0, 1)
        )
        # Gradients of -log(cdf_upper - cdf_lower) with respect to each edge, in a form that avoids division by zero.
        gap_term = 1 / np.expm1(np.diff(edges))[levels]
        grad_lower = cdf_lower + gap_term
        grad_upper = cdf_upper - 1 - gap_term
        grad_edges = (
            np.bincount(levels, grad_lower, n_thresholds + 2)
            + np.bincount(levels + 1, grad_upper, n_thresholds + 2)
        )[1:-1]
        grad_weights = penalty - np.bincount(
            columns, (grad_lower + grad_upper)[rows], features
        )
        gradient = np.concatenate([grad_weights, np.cumsum(grad_edges[::-1])[::-1]])

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-2)
        )
        params = np.maximum(
            lower_bounds,
            params - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction,
        )
    return params[:features], np.cumsum(params[features:])


def _select_top_features(examples: DataFrame, max_features: int) -> list[str]:
    """Select the features whose examples exceed the mean grade by the most standard errors."""
    mean_grade = examples.agg(F.avg("grade")).first()[0] or 0.0
    features = F.array_distinct(_with_stems(F.array_distinct(split_words("text"))))
    by_feature = examples.select(F.explode(features).alias("name"), "grade").groupBy(
        "name"
    )
    feature_stats = by_feature.agg(
        F.count("*").alias("examples"),
        (F.sum("grade") - mean_grade * F.count("*")).alias("excess"),
    )
    ranked = feature_stats.filter("examples > 1 AND excess > 0").orderBy(
        F.expr("excess / sqrt(examples)").desc(), "name"
    )
    return [row.name for row in ranked.limit(max_features).collect()]


def _extract_vocabulary_features(
    text: Column | str, vocabulary: Collection[str]
) -> Column:
    """Return a text's features that are in ``vocabulary``, keeping up to ``MAX_TERM_FREQUENCY`` occurrences of each."""
    stems = sorted({feature[:STEM_LETTERS] for feature in vocabulary})
    words = F.filter(
        split_words(text), lambda word: word.substr(1, STEM_LETTERS).isin(stems)
    )
    sorted_features = F.sort_array(
        F.filter(_with_stems(words), lambda feature: feature.isin(list(vocabulary)))
    )
    return _let(
        sorted_features,
        lambda arr: F.filter(
            arr,
            lambda feature, index: ~feature.eqNullSafe(
                F.get(arr, index - MAX_TERM_FREQUENCY)
            ),
        ),
    )


def _with_stems(words: Column) -> Column:
    def stem(word: Column) -> Column:
        return F.when(F.length(word) > STEM_LETTERS, word.substr(1, STEM_LETTERS))

    return _let(
        words, lambda arr: F.concat(arr, F.array_compact(F.transform(arr, stem)))
    )


def _let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once even if ``fn`` references it several times."""
    return F.transform(F.array(value), fn)[0]


def _toxicity_probability(model: SeverityModel, score: Column) -> Column:
    return model.exceedance(score)[0] if model.thresholds else F.lit(0.0)


def _is_toxic(model: SeverityModel, score: Column, cutoff: float) -> Column:
    return (score > 0) & (_toxicity_probability(model, score) >= cutoff)
