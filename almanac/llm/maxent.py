"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

The softmax is factored by class, following Goodman, "Classes for Fast Maximum Entropy Training" (2001), and classes are
factored recursively down to single tokens. A token's probability is the product of the decisions on its path in
``class_tree``. Every decision, including the last, is a ``hashed_softmax`` over n-gram and skip-gram features.

Training uses iterative parameter mixing, following McDonald et al., "Distributed Training Strategies for the Structured
Perceptron" (2010). In each step, every task runs gradient descent on its partition and Spark merges the updates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.arrays import iter_text_slices
from almanac.llm.class_tree import ARITY
from almanac.llm.corpus import in_fold, read_documents, materialize, text_or_empty
from almanac.llm.hashed_softmax import FeatureConfig, HashedSoftmax, pace
from almanac.llm.vocabulary import Vocabulary, unpack_ids
from almanac.session import default_task_count

_SLICE_BYTES = 2 * 2**20
_ROWS_PER_UPDATE = 256
_TOKENS_PER_TASK = 2**24


@dataclass(frozen=True)
class TrainingConfig:
    """The model's features and training schedule."""

    features: FeatureConfig = FeatureConfig()
    max_listed: int = 2**19
    """Maximum number of token ids sent to tasks. The rest are looked up with a join, which gives the same result."""
    n_steps: int = 4
    """Number of training steps. Each text is used in exactly one, and task updates are mixed after each step."""
    learning_rate: float = 0.6
    min_task_tokens: int = 2**16
    """Minimum tokens per task. This caps the task count, because each task's update has a fixed size."""


@dataclass(frozen=True)
class LanguageModel:
    """A trained model and the materialized ``Vocabulary.encode`` output for its input corpus."""

    vocabulary: Vocabulary
    softmax: HashedSoftmax
    corpus: DataFrame

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each row of ``docs`` (default: the model's corpus).

        ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the same under a unigram
        model with add-one smoothing. ``n_known`` counts tokens seen in training; all others map to a single unknown
        token. A null or empty text consists of just the end token. Rows are scored independently, so ids may be null or
        duplicated. Empty input gives empty output, and other columns are ignored.
        """
        vocabulary = self.vocabulary
        softmax = self.softmax
        id_type = self.vocabulary.id_type

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            scores = []
            for chunk in iter_text_slices(texts, _SLICE_BYTES):
                ids, offsets = unpack_ids(chunk, id_type)
                scores.append(
                    np.add.reduceat(
                        softmax.log10_chances(softmax.tokens(ids, offsets)),
                        offsets[:-1],
                    )
                )
            return pa.array(np.concatenate(scores))

        encoded = self.corpus
        if docs is not None:
            encoded = vocabulary.encode(
                docs.select("doc_id", text_or_empty().alias("text"))
            )
        log_total = math.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
        base_score = (F.col("log_counts") - F.col("n_tokens") * log_total).alias(
            "base_score"
        )
        return encoded.select(
            "doc_id",
            "n_tokens",
            "n_known",
            base_score,
            score_texts("ids").alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    held_out: Column | None = None,
) -> LanguageModel:
    """Build a vocabulary from all texts that are not ``held_out``, then train on them for one epoch.

    Null texts are treated as empty, duplicate rows count each time, and other columns are ignored. For empty input, the
    vocabulary contains only the unknown token. The weights depend somewhat on the number of tasks per step.
    """
    if min(config.features.bits) < math.log2(_ROWS_PER_UPDATE):
        raise ValueError(
            f"A model needs at least {_ROWS_PER_UPDATE} rows per template."
        )
    is_held_out = F.lit(False) if held_out is None else held_out
    step = (
        F.when(is_held_out, -1)
        .otherwise(F.crc32(text_or_empty()) % config.n_steps)
        .cast("int")
    )
    texts = docs.select("doc_id", step.alias("step"), text_or_empty().alias("text"))
    vocabulary = Vocabulary.of(
        texts.filter(F.col("step") >= 0).select("text"), config.max_listed
    )
    corpus = materialize(vocabulary.encode(texts), "step")

    spark = docs.sparkSession
    tokens_per_step = vocabulary.n_tokens // config.n_steps
    parallelism = min(
        spark.sparkContext.defaultParallelism, tokens_per_step // config.min_task_tokens
    )
    n_tasks = max(
        1,
        parallelism,
        min(default_task_count(spark), tokens_per_step // _TOKENS_PER_TASK),
    )
    softmax = HashedSoftmax.untrained(
        vocabulary.tree, config.features, config.learning_rate
    )
    partition_fn = (
        DataFrame.coalesce
        if len(corpus.inputFiles()) >= n_tasks * config.n_steps
        else DataFrame.repartition
    )
    for step_index in range(config.n_steps):
        step_df = partition_fn(
            corpus.filter(F.col("step") == step_index).select("ids"), n_tasks
        )
        softmax = _run_training_step(softmax, step_df, vocabulary.id_type)
    return LanguageModel(vocabulary, softmax, corpus)


def _run_training_step(
    softmax: HashedSoftmax, encoded: DataFrame, id_type: np.dtype
) -> HashedSoftmax:
    """Train a local model on each partition, then merge the deltas for each weight row.

    Plain averaging would lose most of what is learned about a rare feature, since each task makes little progress on
    it. Instead, each delta is extrapolated to its estimated optimum. These targets are averaged, weighted by update
    count, and the result is scaled to the progress expected from all the updates combined.
    """
    shape = (-1, _ROWS_PER_UPDATE, ARITY)
    initial = softmax.compact()
    n_before = initial.n_uses.reshape(*shape[:2], 1)
    convergence_rate = partial(pace, initial.features, initial.learning_rate)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = initial.copy()
        for batch in batches:
            for chunk in iter_text_slices(batch["ids"], _SLICE_BYTES):
                local_model.descend(local_model.tokens(*unpack_ids(chunk, id_type)))
        deltas = (
            (local_model.weights - initial.weights).astype(np.float16).reshape(shape)
        )
        counts = (local_model.n_uses - initial.n_uses.astype(np.int64)).reshape(
            shape[:2]
        )
        if len(shards := np.flatnonzero(counts.any(axis=1))):
            columns = [
                shards,
                [deltas[shard].tobytes() for shard in shards],
                [counts[shard].tobytes() for shard in shards],
            ]
            yield pa.record_batch(columns, names=["part", "changes", "uses"])

    def merge_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_sums, total_counts = {}, {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = row["part"]
            counts = np.frombuffer(row["uses"], np.int64)[:, None]
            deltas = np.frombuffer(row["changes"], np.float16).reshape(shape[1:])
            target_sums[shard] = target_sums.get(shard, 0) + deltas / convergence_rate(
                n_before[shard], counts
            )
            total_counts[shard] = total_counts.get(shard, 0) + counts
        for shard, counts in total_counts.items():
            deltas = (
                target_sums[shard] * convergence_rate(n_before[shard], counts)
            ).astype(np.float32)
            yield pa.record_batch(
                {
                    "part": [shard],
                    "changes": [deltas.tobytes()],
                    "uses": [counts.tobytes()],
                }
            )

    schema = "part long, changes binary, uses binary"
    merged = softmax.copy()
    for shard, deltas, counts in (
        encoded.mapInArrow(train_partition, schema)
        .repartition("part")
        .mapInArrow(merge_updates, schema)
        .collect()
    ):
        merged.weights.reshape(shape)[shard] += np.frombuffer(
            deltas, np.float32
        ).reshape(shape[1:])
        merged.n_uses.reshape(shape[:2])[shard] += np.frombuffer(counts, np.int64)
    return merged


def score_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six of seven folds, and return the log probability of every document."""
    held_out = in_fold(2, 7)
    model = train_language_model(read_documents(spark, data_dir), held_out=held_out)
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    return model.score().select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
