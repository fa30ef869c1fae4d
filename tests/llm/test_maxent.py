import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from almanac.llm import maxent
from almanac.llm.class_tree import ClassTree
from almanac.llm.corpus import in_fold, read_documents
from almanac.llm.hashed_softmax import FeatureConfig, HashedSoftmax
from almanac.llm.maxent import (
    TrainingConfig,
    score_likelihood_job,
    train_language_model,
)
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def brute_force(training_texts, rows):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_freqs = [counts[token] for token in tokens(text)]
        yield doc_id, len(token_freqs), sum(map(bool, token_freqs)), round(
            math.fsum(math.log10((n + 1) / total) for n in token_freqs), 5
        )


def get_unigram_scores(scored):
    return [
        (*row[:3], round(row[3], 5))
        for row in collect_sorted_rows(
            scored, "doc_id", "n_tokens", "n_known", "base_score"
        )
    ]


def mix_bits(value):
    value %= 2**64
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value ^ value >> 31


def iter_softmax_steps(model, ids):
    """Yield (weight rows, child probabilities, target child) for each node on the tree path of each token in a text."""
    tree, features = model.tree, model.features
    row_offsets = np.cumsum([0, *(2**bits for bits in features.bits)]).tolist()
    blocks = [int(np.flatnonzero(tree.first_ids <= token_id)[-1]) for token_id in ids]
    classes = tree.classes[blocks].tolist()
    for position, (token_id, current_node) in enumerate(zip(ids, blocks)):
        offset = token_id - int(tree.first_ids[current_node])
        path = []
        for height in range(tree.heights[current_node]):
            path.append(
                (-1 - 16 * current_node - height, 0, *divmod(offset // 16**height, 16))
            )
        while (parent := int(tree.parents[current_node])) >= 0:
            path.append(
                (parent, parent + 1 - len(tree.heights), 0, tree.places[current_node])
            )
            current_node = parent
        for node, prior_index, index_in_block, child in path:
            templates = [(ids, template) for template in features.of_tokens]
            templates += [
                (classes, template)
                for template in features.of_classes
                if node >= tree.first_upper
            ]
            weight_rows = []
            for (context_ids, template), row_offset, bits in zip(
                templates, row_offsets, features.bits
            ):
                context_hash = sum(
                    (2 * lag + 1) * mix_bits(context_ids[position - lag] + 1)
                    for lag in template
                    if lag <= position
                )
                feature_hash = (
                    context_hash + mix_bits(node) + index_in_block * 0x9E3779B1
                )
                weight_rows.append(
                    row_offset + (feature_hash * 0x9E3779B1 % 2**32 >> 32 - bits)
                )
            exp_logits = np.exp(
                tree.log_priors[prior_index]
                + model.weights[weight_rows].sum(axis=0, dtype=float)
            )
            yield weight_rows, exp_logits / exp_logits.sum(), child


@pytest.fixture
def random_softmax():
    """Return a model with dense random weights over 5,000 tokens, in blocks of every height up to three."""
    sizes = np.array([4500, 300, 17, 1, 180, 2])
    rng = np.random.default_rng(0)
    tree = ClassTree.of(
        np.array([0, 0, 0, 0, 1, 1]),
        sizes,
        sizes * np.array([2, 3, 40, 900, 2, 70]),
        n_frequent=3,
    )
    model = HashedSoftmax.untrained(
        tree, FeatureConfig(token_bits=9, class_bits=8), learning_rate=0.6
    )
    model.weights[:] = rng.standard_normal(model.weights.shape) / 2
    model.n_uses[:] = rng.integers(100, size=len(model.n_uses))
    return model


def test_beats_unigram_baseline_on_held_out_sample_documents(spark):
    rows = sorted(read_sample_rows("documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    scored = score_likelihood_job(spark, get_sample_dir()).toArrow()
    assert get_unigram_scores(scored) == list(brute_force(training_texts, rows))
    assert set(scored["train_tokens"].to_pylist()) == {
        sum(len(tokens(text)) for text in training_texts)
    }

    held_out_pdf = scored.filter(scored["held_out"]).to_pandas()
    assert set(held_out_pdf.doc_id) == held_out_ids
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.95
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() > 0.3


@pytest.mark.parametrize("max_listed", [0, 40, 10**6])
def test_edge_case_counts_are_exact_regardless_of_max_listed(spark, max_listed):
    training_rows = edge_case_documents()
    rows = [*training_rows, (20, random_text(7, 300)), (21, "ONE unseen")]
    docs_df = with_conflicting_columns(documents(spark, training_rows), "n")
    with settings(spark, LARGE_DATA_CONF):
        model = train_language_model(docs_df, TrainingConfig(max_listed=max_listed))
        scored = model.score(
            with_conflicting_columns(documents(spark, rows), "score", "token")
        ).toArrow()
    assert len(model.vocabulary.listed) <= max_listed
    assert Counter(get_unigram_scores(scored)) == Counter(
        brute_force([text for _, text in training_rows], rows)
    )
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())

    token_to_id = {
        token.encode(): token_id
        for token, token_id in collect_sorted_rows(
            model.vocabulary.table, "token", "id"
        )
    }
    assert sorted(token_to_id.values()) == list(
        range(1, model.vocabulary.n_distinct + 1)
    )
    scores = dict(collect_sorted_rows(scored, "doc_id", "score"))
    for doc_id in (1, 8, 20, 21):
        ids = [
            token_to_id.get(token, 0)
            for token in [*tokens(dict(rows)[doc_id])[:-1], b"\n"]
        ]
        expected = math.fsum(
            math.log10(probs[child])
            for _, probs, child in iter_softmax_steps(model.softmax, ids)
        )
        assert scores[doc_id] == pytest.approx(expected, rel=1e-5)


def test_learns_skip_gram_dependencies(spark):
    rng = Random(0)

    def generate_text(get_closing_index):
        """Generate word triples in which the first word determines the third and the second is random."""
        indices = rng.choices(range(6), k=300)
        return " ".join(
            f"open{n} filler{rng.randrange(60)} close{get_closing_index(n)}"
            for n in indices
        )

    model = train_language_model(
        documents(spark, [(n, generate_text(int)) for n in range(200)])
    )
    eval_df = documents(
        spark, [(1, generate_text(int)), (2, generate_text(lambda n: (n + 1) % 6))]
    )
    (_, matched_base, matched_score), (_, mismatched_base, mismatched_score) = (
        collect_sorted_rows(model.score(eval_df), "doc_id", "base_score", "score")
    )
    assert matched_base == pytest.approx(mismatched_base, rel=0.01)
    assert matched_score > matched_base + 300 and matched_score > mismatched_score + 150


def test_learns_bigrams_of_rare_words_with_shared_prefixes(spark):
    rng = Random(0)
    common_words = [f"w{i}" for i in range(150)]
    texts = [
        " ".join([*rng.choices(common_words, k=100), f"qq{n % 2} zz{n % 2}"])
        for n in range(1200)
    ]
    model = train_language_model(documents(spark, enumerate(texts)))
    assert model.vocabulary.table.where("n > 600").count() > 128
    eval_df = documents(
        spark, enumerate(["w1 qq0 zz0", "w1 qq0 zz1", "w1 qq1 zz1", "w1 qq1 zz0"])
    )
    scores = [
        score
        for _, score in collect_sorted_rows(model.score(eval_df), "doc_id", "score")
    ]
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 1


def test_distributed_training_nearly_matches_single_task_gain(spark, monkeypatch):
    def measure_held_out_gain():
        model = train_language_model(
            read_documents(spark, get_sample_dir()), held_out=in_fold(2, 7)
        )
        monkeypatch.setattr(maxent, "_TOKENS_PER_TASK", 1)
        return (
            model.score()
            .where(in_fold(2, 7))
            .selectExpr("sum(score - base_score)")
            .first()[0]
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        single_task_gain = measure_held_out_gain()
        multi_task_gain = measure_held_out_gain()
    assert (
        multi_task_gain != single_task_gain and multi_task_gain > 0.9 * single_task_gain
    )


def test_token_probabilities_sum_to_one(random_softmax):
    ids = np.column_stack([np.tile([7, 4900, 0], (5001, 1)), np.arange(5001)]).ravel()
    probs = (
        10
        ** random_softmax.log10_chances(
            random_softmax.tokens(ids, np.arange(0, len(ids) + 1, 4))
        )[3::4]
    )
    assert probs.sum() == pytest.approx(1, rel=1e-5) and len(set(probs)) == 5001


def test_softmax_is_numerically_stable_with_extreme_weights(random_softmax):
    random_softmax.weights[:] *= 1000
    ids = np.column_stack([np.full(5001, 7), np.arange(5001)]).ravel()
    log_probs = random_softmax.log10_chances(
        random_softmax.tokens(ids, np.arange(0, len(ids) + 1, 2))
    )
    assert np.isfinite(log_probs).all() and (
        10 ** log_probs[1::2]
    ).sum() == pytest.approx(1, rel=1e-5)


def test_gradient_descent_step_matches_reference(random_softmax):
    sequences = [
        Random(seed).choices([*range(0, 5001, 97), 4818, 5000], k=60)
        for seed in range(3)
    ]
    gradients = np.zeros(random_softmax.weights.shape)
    update_counts = np.zeros(len(random_softmax.weights))
    for weight_rows, probs, child in (
        step for ids in sequences for step in iter_softmax_steps(random_softmax, ids)
    ):
        gradients[weight_rows] += probs - np.eye(16)[child]
        update_counts[weight_rows] += 1
    expected = (
        random_softmax.weights
        - gradients
        / (np.sqrt(random_softmax.n_uses + 16) / 0.6 + update_counts / 2)[:, None]
    )
    random_softmax.descend(
        random_softmax.tokens(np.ravel(sequences), np.array([0, 60, 120, 180]))
    )
    np.testing.assert_allclose(random_softmax.weights, expected, atol=1e-5)


def test_rare_token_with_invalid_utf8_is_in_vocabulary(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF2062') AS text")
    assert collect_sorted_rows(
        train_language_model(docs_df, TrainingConfig(max_listed=0)).score(docs_df),
        "n_tokens",
        "n_known",
    ) == [(3, 3)]


def test_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert collect_sorted_rows(model.score(documents(spark, [(1, "a")]))) == [
        (1, 2, 0, 0, 0)
    ]
