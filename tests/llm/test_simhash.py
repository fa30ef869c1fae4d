import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from almanac.llm import simhash
from almanac.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    near_duplicate_groups,
    near_duplicates_job,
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


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def components(adjacency):
    """Label each node with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


def within(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def brute_force(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [fingerprint(text) for _, text in rows]
    return [
        (doc_id, fp, rows[root][0])
        for (doc_id, _), fp, root in zip(
            rows, fingerprints, components(within(fingerprints, 3))
        )
    ]


def make_near_duplicates(n_copies):
    return [
        (100 + n, random_text(9, 2000) + random_text(n, n % 7)) for n in range(n_copies)
    ]


def test_sample_documents_match_brute_force(spark):
    expected = brute_force(read_sample_rows("documents", "doc_id", "text"))
    assert collect_sorted_rows(near_duplicates_job(spark, get_sample_dir())) == [
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    ]


def test_edge_cases_and_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_STRETCH_BYTES", 5)
    rows = [
        *edge_case_documents(),
        (9, "Two WORDS"),
        (10, "two\twords "),
        (11, "É"),
        (12, "é"),
        *make_near_duplicates(30),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "fingerprint", "root")
    actual = [
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in collect_sorted_rows(
            near_duplicate_groups(docs_df)
        )
    ]
    assert Counter(actual) == Counter(brute_force(rows))
    assert len({fp for _, fp, component_id in actual if component_id == 100}) > 1


@pytest.mark.parametrize(
    ("distance", "n_expected"), [(0, 1), (1, 1), (2, 1), (3, 1), (3, 10**10), (4, 1)]
)
def test_edges_are_within_hamming_distance_and_preserve_components(
    spark, distance, n_expected
):
    rng = Random(distance)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(250):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed_fingerprints = (
        np.array(fingerprints := sorted(set(fingerprints)), np.uint64)
        .view(np.int64)
        .tolist()
    )
    edges = build_hamming_edges(
        spark.createDataFrame(signed_fingerprints, "long").toDF("fingerprint"),
        distance,
        n_expected,
    ).collect()

    adjacency = np.eye(len(fingerprints), dtype=bool)
    for edge in edges:
        src, dst = map(signed_fingerprints.index, edge)
        adjacency[src, dst] = adjacency[dst, src] = True
    assert within(fingerprints, distance)[adjacency].all()
    assert components(adjacency) == components(within(fingerprints, distance))


def test_long_chain_forms_one_component_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_LINKS_AT_ONCE", 4)
    monkeypatch.setattr(simhash, "simhash", lambda text, _: F.col("text").cast("long"))
    chain = [(50 - n, str(2 ** (3 * n) - 1)) for n in range(21)]
    groups_df = near_duplicate_groups(documents(spark, [*chain, (1, str(-(2**60)))]))
    assert collect_sorted_rows(groups_df, "component_id") == [(1,), *[(30,)] * 21]


@pytest.mark.parametrize("mode", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, mode):
    rows = [*edge_case_documents(), *make_near_duplicates(10)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    with settings(spark, mode):
        deduplicated = drop_near_duplicates(docs_df).toArrow()
    reference_rows = brute_force(rows)
    roots = set(components(within([fp for _, fp, _ in reference_rows], 3)))
    assert Counter(deduplicated["doc_id"].to_pylist()) == Counter(
        reference_rows[root][0] for root in roots
    )
    assert deduplicated.column_names == docs_df.columns


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
