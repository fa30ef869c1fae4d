import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm.quality import (
    FEATURE_NAMES,
    document_features,
    fit_quality_model,
    filter_by_quality,
    score_quality_job,
)
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_examples():
    """Return synthetic documents and labels: 1 for clean text, 0 for upper-cased or symbol-heavy text."""
    transforms = [
        str,
        str,
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "### "),
    ]
    rows = [(100 + n, transforms[n % 4](random_text(n, 40 + 5 * n))) for n in range(60)]
    return rows, [(100 + n, int(n % 4 < 2)) for n in range(60)]


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    scored = collect_sorted_rows(score_quality_job(spark, get_sample_dir()))
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    assert len(scored) == len(read_sample_rows("documents", "doc_id"))
    for doc_id, held_out, score, predicted in scored:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2,
            score >= 0.7,
        )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in scored
                    if row[1] and labels.get(row[0]) == label
                ]
            )
            >= 0.94
        )

    held_out_ids = {doc_id for doc_id, held_out, *_ in scored if held_out}
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{get_sample_dir()}/documents.parquet")
    rescored = collect_sorted_rows(score_quality_job(spark, str(tmp_path)))
    assert [row[2] for row in rescored] == pytest.approx([row[2] for row in scored])


def test_scores_match_regularised_discriminant_analysis_posterior(spark):
    rows, labels = make_labelled_examples()
    labels = [(doc_id, doc_id // 4 % 2) for doc_id, _ in labels]
    docs_df = documents(spark, rows)
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        pooling=0.2,
        shrinkage=0.3,
    )
    scored_df = docs_df.select(
        "doc_id", document_features(F.col("text")), model.score(F.col("text"))
    )
    _, features, scores = map(np.array, zip(*sorted(scored_df.collect())))

    features_by_class = [
        features[[label == class_label for _, label in labels]]
        for class_label in (0, 1)
    ]
    pooled_covariance = sum(
        np.cov(samples.T, bias=True) * len(samples) for samples in features_by_class
    ) / len(features)
    densities = []
    for samples in features_by_class:
        covariance = 0.7 * (
            0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_covariance
        ) + 0.3 * np.diag(features.var(axis=0) + 1e-4)
        centred = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert scores == pytest.approx(densities[1] / sum(densities), rel=1e-6)


def test_features_match_hand_computed_ratios(spark):
    [[features]] = (
        documents(spark, [(1, "Go go go!\n#1\n#1\n#1")])
        .select(document_features(F.col("text")))
        .collect()
    )
    ratios = {name: np.sin(value) ** 2 for name, value in zip(FEATURE_NAMES, features)}
    expected = {
        "capitals": 1 / 18,
        "digits": 3 / 18,
        "top_word": 2 / 6,
        "echoes": 2 / 6,
        "repeated_lines": 2 / 18,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)


def test_all_features_match_python_reference(spark):
    def arcsine_ratio(count, items):
        return math.asin(math.sqrt(count / max(len(items), 1)))

    rows = list(
        enumerate(
            [*(text for _, text in edge_case_documents()), "Go go go!\n#1\n#1\n#1"]
        )
    )
    for doc_id, features in (
        documents(spark, rows)
        .select("doc_id", document_features(F.col("text")))
        .collect()
    ):
        text_bytes = (rows[doc_id][1] or "").encode()
        words, char_classes = text_bytes.split(), [
            rb"A-Z",
            rb"0-9",
            rb".,;:",
            rb"!?",
            rb"#$%&*+<=>@\\^_`{|}~",
            rb"\n",
        ]
        assert features == pytest.approx(
            [
                *(
                    arcsine_ratio(
                        len(re.findall(b"[%s]" % char_class, text_bytes)), text_bytes
                    )
                    for char_class in char_classes
                ),
                (1 + len(words)) ** -0.5,
                math.log((1 + len(text_bytes)) / (1 + len(words))),
                math.log(2 + len(set(words)), 2 + len(words)),
                arcsine_ratio(max(Counter(words).values(), default=1) - 1, words),
                arcsine_ratio(
                    sum(word == next_word for word, next_word in zip(words, words[1:])),
                    words,
                ),
                arcsine_ratio(
                    sum(
                        max(n - 2, 0) * len(line)
                        for line, n in Counter(text_bytes.split(b"\n")).items()
                    ),
                    text_bytes,
                ),
            ]
        )


def test_scores_and_filters_edge_case_documents(spark):
    rows, labels = make_labelled_examples()
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, *edge_case_documents()]), "quality", "statistics"
    )
    edge_case_labels = [(None, 1), (1, None), (2, 7), (5, 1), (5, 1), (6, 1), (404, 0)]
    model = fit_quality_model(
        docs_df,
        with_conflicting_columns(
            spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA), "text"
        ),
    )
    scores = collect_sorted_rows(docs_df.select("doc_id", model.score(F.col("text"))))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]

    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(
        filtered_df.filter("doc_id BETWEEN 100 AND 200"), "doc_id"
    ) == [(doc_id,) for doc_id, label in labels if label]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(n, 1) for n in range(100, 108)], 0.9)]
)
def test_falls_back_to_prior_when_a_label_class_is_missing(spark, labels, expected):
    docs_df = documents(spark, make_labelled_examples()[0])
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        score for (score,) in docs_df.select(model.score(F.col("text"))).collect()
    ] == pytest.approx([expected] * 60)
    assert filter_by_quality(documents(spark, []), model).isEmpty()
