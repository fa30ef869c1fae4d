import hashlib
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from almanac.llm.deep_shallow import suffix_ranks, read_uint64_words
from almanac.llm.suffix_dedup import (
    _RoutingHop,
    _assign_blocks,
    find_repeats,
    remove_repeats,
    repeated_passages_job,
)
from tests.llm.support import (
    assert_passed_through,
    documents,
    edge_case_documents,
    random_text,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows


def brute_force(rows, length):
    """Yield each row's ID, bytes and repeated spans by checking every window against those already seen."""
    seen = set()
    texts = [(id_, (text or "").encode()) for id_, text in rows]
    for id_, data in sorted(
        texts, key=lambda row: (row[0] is None, row[0], zlib.crc32(row[1]))
    ):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                repeat_mask[start : start + length] = b"x" * length
            seen.add(window)
        yield id_, data, tuple(
            match.span() for match in re.finditer(b"x+", repeat_mask)
        )


def assert_matches_brute_force(result, rows, length):
    actual = Counter(
        (
            row["doc_id"],
            (row["text"] or "").encode(),
            tuple((span["start"], span["end"]) for span in row["repeats"]),
        )
        for row in result.to_pylist()
    )
    assert actual == Counter(brute_force(rows, length))


@pytest.mark.parametrize(
    ("depth", "shallow_depth"), [(8, 24), (13, 8), (100, 24), (100, 200)]
)
@pytest.mark.parametrize("rare_share", [0, 0.02, 0.5])
def test_suffix_ranks_match_sorted_order(depth, shallow_depth, rare_share):
    rng = np.random.default_rng(depth)
    data = np.where(
        rng.random(3000) < rare_share, rng.choice([0, 1, 255], 3000), 128
    ).astype(np.uint8)
    starts = rng.permutation(len(data) - depth + 1)[:2500]
    sizes = np.array([1, 0, 2, 497, 2000])
    keys = [
        (bucket, data[start : start + depth].tobytes())
        for bucket, start in zip(np.repeat(range(5), sizes), starts)
    ]
    ranks = {key: rank for rank, key in reversed(list(enumerate(sorted(keys))))}
    assert suffix_ranks(
        read_uint64_words(data), starts, sizes, depth, shallow_depth
    ).tolist() == [ranks[key] for key in keys]


def test_sample_documents_match_brute_force(spark):
    def summarize(id_, data, spans):
        deduped = b"".join(
            data[start:end]
            for (_, start), (end, _) in zip(((0, 0), *spans), (*spans, (len(data), 0)))
        )
        return (
            id_,
            len(data),
            len(data) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )

    result = repeated_passages_job(spark, get_sample_dir())
    expected = [
        summarize(*row)
        for row in brute_force(read_sample_rows("documents", "doc_id", "text"), 100)
    ]
    assert sorted(map(tuple, result.collect())) == expected
    assert (
        get_query_plan(result).count("ReusedExchange") == 2
    ), "the texts are shuffled more than once"


def test_repeat_requires_min_length_within_one_document(spark):
    passage = hashlib.shake_128().hexdigest(50)
    texts = [
        passage,
        f"<{passage}>",
        f"<{passage[:99]}>",
        passage[:60],
        passage[60:],
        passage * 2,
    ]
    result = (
        find_repeats(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [list(map(tuple, row.repeats)) for row in result] == [
        [],
        [(1, 101)],
        [(0, 100)],
        [],
        [],
        [(0, 200)],
    ]


def test_edge_case_documents_match_brute_force(spark):
    rows = [
        *edge_case_documents(),
        (9, "ab" * 100_000),
        (10, random_text(4, 30_000)[1000:90_000]),
    ]
    result = find_repeats(
        with_conflicting_columns(documents(spark, rows), "repeats")
    ).toArrow()
    assert_matches_brute_force(result, rows, 100)
    assert_passed_through(result)


@pytest.mark.parametrize(("length", "bucket_segments"), [(100, 3), (24, 1), (8, 50)])
def test_splitting_hot_buckets_preserves_results(
    spark, length, bucket_segments, monkeypatch
):
    monkeypatch.setattr("almanac.llm.suffix_dedup._SEGMENTS_AT_ONCE", 200)
    rng = Random(length)
    shared_passages = [
        random_text(0, 6),
        random_text(1, 10),
        random_text(2, 30),
        "-" * 130,
    ]
    rows = [
        (
            n,
            "".join(
                rng.choice([*shared_passages, rng.choice("xyz"), random_text(n, 3)])
                for _ in range(4)
            ),
        )
        for n in range(250)
    ]
    result = find_repeats(
        documents(spark, rows),
        length,
        block_bytes=4000,
        bucket_segments=bucket_segments,
    )
    assert_matches_brute_force(result.toArrow(), rows, length)


@pytest.mark.parametrize(
    ("n_blocks", "n_hops"), [(16, 1), (1024, 1), (1025, 2), (25_000_000, 3)]
)
def test_routing_colocates_equal_anchors_with_bounded_fan_out(n_blocks, n_hops):
    rng = np.random.default_rng(n_blocks)
    hops = _RoutingHop.route(n_blocks)
    anchors = rng.integers(-(2**63), 2**63, 50_000)

    def get_destination(node, anchor):
        for hop in hops:
            node = hop.send(node, np.array([anchor]), np.array([1]))["to"][0].as_py()
        return node

    senders = [0, n_blocks - 1, *rng.integers(n_blocks, size=8).tolist()]
    assert len(hops) == n_hops
    assert all(
        len({get_destination(sender, anchor) for sender in senders}) == 1
        for anchor in anchors[:20]
    )
    assert all(
        len(hop.send(n_blocks - 1, anchors, np.ones_like(anchors))) <= 1024
        for hop in hops
    )


@pytest.mark.parametrize("fan_out", [4, 8])
def test_multi_hop_routing_preserves_results(spark, fan_out, monkeypatch):
    monkeypatch.setattr("almanac.llm.suffix_dedup._FAN_OUT", fan_out)
    # Each text has a unique passage, a passage shared with one other text, and a passage shared by all.
    rows = [
        (n, random_text(n, 20) + random_text(1000 + n // 2, 30) + random_text(2000, 30))
        for n in range(200)
    ]
    block_bytes = sum(len(text.encode()) for _, text in rows) // 40
    result = find_repeats(
        documents(spark, rows), block_bytes=block_bytes, bucket_segments=5
    )
    assert_matches_brute_force(result.toArrow(), rows, 100)
    assert (
        get_query_plan(result).count("ReusedExchange") > 2
    ), "no relay reuses its shuffle for the answers"


def test_duplicate_rows_exceeding_block_size_keep_one_original(spark):
    rows = [*[(None, random_text(0, 30))] * 300, (1, random_text(1, 30))]
    assert_matches_brute_force(
        find_repeats(documents(spark, rows), block_bytes=4000).toArrow(), rows, 100
    )


def test_near_duplicates_share_a_block_unless_cluster_is_oversized(spark):
    pairs = [(n, random_text(n // 2, 20) + "edited" * (n % 2)) for n in range(400)]
    large_cluster = [
        (n, random_text(1000, 15) + random_text(n % 300, 5)) for n in range(400, 1000)
    ]
    docs = documents(spark, pairs + large_cluster)
    assigned_df, n_blocks = _assign_blocks(
        docs.selectExpr("doc_id AS id", "text", "crc32(text) AS checksum"), 10_000
    )

    block_by_id = dict(assigned_df.select("id", "block").collect())
    assert all(block_by_id[n] == block_by_id[n + 1] for n in range(0, 400, 2))
    assert (
        max(Counter(block_by_id.values()).values()) < 2.5 * len(block_by_id) / n_blocks
    )
    assert_matches_brute_force(
        find_repeats(docs, block_bytes=10_000).toArrow(), pairs + large_cluster, 100
    )


def test_remove_repeats_preserves_multibyte_characters_and_unique_documents(spark):
    passage = random_text(0, 40)
    rows = [
        (1, f"ä{passage}ä"),
        (2, f"Ĥ{passage}é"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, random_text(1, 40)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = remove_repeats(docs)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result, "doc_id", "text") == [
        rows[0],
        (2, "Ĥé"),
        *rows[3:],
    ]


def test_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []
