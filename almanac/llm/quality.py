"""Document quality classifier using regularized quadratic discriminant analysis (QDA) on text features.

Each class is a Gaussian over the transformed features. Its covariance is shrunk towards the pooled covariance and
towards the diagonal of overall variances, as in Friedman, "Regularized Discriminant Analysis" (1989).
"""

from __future__ import annotations

import string
import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.arrays import (
    flatten_bytes,
    list_array,
    lengths_to_parent_indices,
    run_start_mask,
    split_words,
    iter_text_slices,
)
from almanac.llm.corpus import in_fold, read_corpus_table, read_documents, text_or_empty
from almanac.scaling.joins import prefilter_by_bitmap

DEFAULT_QUALITY_THRESHOLD = 0.7

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "line_ends": "\n",
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "shortness",
    "word_length",
    "distinct_words",
    "top_word",
    "echoes",
    "repeated_lines",
)
_SLICE_BYTES = 2 * 2**20


def document_features(text: Column) -> Column:
    """Compute the feature vector of the full text, in ``FEATURE_NAMES`` order.

    Ratios use the arcsine square root transform to stabilize their variance.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return list_array(
            _compute_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURE_NAMES),
        )

    return extract_features(text_or_empty(text))


def _compute_features(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [
            _compute_slice_features(text_slice)
            for text_slice in iter_text_slices(texts, _SLICE_BYTES)
        ]
    )


def _compute_slice_features(texts: pa.Array) -> np.ndarray:
    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts))

    data, offsets = flatten_bytes(texts)
    n_bytes = np.diff(offsets)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(chars.encode())] = class_id
    class_ids = byte_to_class[data]
    class_counts = [
        np.diff(np.flatnonzero(class_ids == i + 1).searchsorted(offsets))
        for i in range(len(_BYTE_CLASSES))
    ]

    _, word_ids, word_offsets = split_words(texts)
    n_words = np.diff(word_offsets)
    top_word_repeats = np.zeros(len(texts), np.int64)
    word_keys = lengths_to_parent_indices(n_words) << 32 | word_ids
    unique_word_keys, word_counts = np.unique(word_keys, return_counts=True)
    np.maximum.at(top_word_repeats, unique_word_keys >> 32, word_counts - 1)

    lines = pc.split_pattern(texts, "\n")
    encoded_lines = lines.flatten().dictionary_encode()
    unique_line_keys, line_counts = np.unique(
        lengths_to_parent_indices(np.diff(lines.offsets)) << 32 | encoded_lines.indices,
        return_counts=True,
    )
    line_bytes = np.asarray(pc.binary_length(encoded_lines.dictionary))[
        unique_line_keys & 0xFFFFFFFF
    ]
    return np.column_stack(
        [
            *(arcsine_ratio(count, n_bytes) for count in class_counts),
            1 / np.sqrt(1 + n_words),
            np.log((1 + n_bytes) / (1 + n_words)),
            # Vocabulary grows as a power of length (Heaps' law), so the exponent is comparable across text lengths.
            np.log(2 + count_per_text(unique_word_keys >> 32)) / np.log(2 + n_words),
            arcsine_ratio(top_word_repeats, n_words),
            arcsine_ratio(
                count_per_text(word_keys[~run_start_mask(word_keys)] >> 32), n_words
            ),
            # Ignore the first two occurrences of a line, since any text may repeat a heading in its footer.
            arcsine_ratio(
                count_per_text(
                    unique_line_keys >> 32, np.maximum(line_counts - 2, 0) * line_bytes
                ),
                n_bytes,
            ),
        ]
    )


@dataclass(frozen=True)
class Gaussian:
    """A class distribution. Stores the covariance's inverse Cholesky factor, so distances take one matrix product."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log prior plus the log likelihood, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(np.diag(self.inverse_factor)).sum()
            - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian per label: ``poor`` for 0 and ``good`` for 1."""

    poor: Gaussian
    good: Gaussian
    is_trained: bool
    """Whether the training data contained examples of both labels."""

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Build a model from ``moments[label]``, the sum of ``outer(x, x)`` per label, where ``x = (1, *features)``."""

        def compute_mean_and_scatter(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            mean = sums[0, 1:] / max(sums[0, 0], 1)
            return mean, sums[1:, 1:] - sums[0, 0] * np.outer(mean, mean)

        counts = moments[:, 0, 0]
        n_rows = max(counts.sum(), 1)
        # If either label has no examples, both classes get the same distribution and only their priors differ.
        class_stats = [
            compute_mean_and_scatter(sums * counts.all()) for sums in moments
        ]
        pooled_cov = sum(scatter for _, scatter in class_stats) / n_rows
        diagonal_cov = np.diag(
            np.diag(compute_mean_and_scatter(moments.sum(axis=0))[1]) / n_rows + 1e-4
        )
        gaussians = []
        for count, (mean, scatter) in zip(counts, class_stats):
            blended_cov = (1 - pooling) * scatter / max(count, 1) + pooling * pooled_cov
            factor = np.linalg.cholesky(
                (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
            )
            gaussians.append(
                Gaussian(
                    mean,
                    np.linalg.inv(factor),
                    np.log((count + 1) / (counts.sum() + 2)),
                )
            )
        return cls(*gaussians, is_trained=bool(counts.all()))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good, based only on the full text. Null is treated as empty."""

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_compute_features(texts)))

        return score_texts(text_or_empty(text))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Train on all documents with a ``quality`` label of 0 or 1. Only two small matrices are collected to the driver.

    Null ids and other label values are ignored. Labels are deduplicated but documents are not, and a document with both
    labels counts towards both classes. If either class has no examples, every text scores the smoothed fraction of good
    examples, which is 0.5 for empty input. Other columns are ignored.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    candidates = prefilter_by_bitmap(
        docs.select("doc_id", "text"), valid_labels, ["doc_id"]
    )
    examples = candidates.select(
        "doc_id", document_features(F.col("text")).alias("statistics")
    ).join(valid_labels, "doc_id")
    terms = ["1D", *(f"statistics[{i}]" for i in range(len(FEATURE_NAMES)))]
    rows, columns = np.triu_indices(len(terms))
    moment_exprs = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(rows, columns)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, sums in (
        examples.groupBy(F.col("quality").cast("int"))
        .agg(F.expr(f"array({moment_exprs})"))
        .collect()
    ):
        moments[label, rows, columns] = moments[label, columns, rows] = sums
    return QualityModel.from_moments(moments, pooling, shrinkage)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, preserving all columns. No shuffle is required.

    A model not trained on both labels can't discriminate, so in that case this warns and returns ``docs`` unfiltered.
    """
    if not model.is_trained:
        warnings.warn(
            "No document is filtered, as none of them has one of the two quality labels.",
            stacklevel=2,
        )
        return docs
    return docs.filter(model.score(F.col("text")) >= threshold)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the classifier."""
    return in_fold(2, 4)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def score_quality_job(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Train the quality classifier on 75% of the labels and score every document."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
