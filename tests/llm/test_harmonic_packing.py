import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from almanac.llm import harmonic_packing
from almanac.llm.corpus import resolve_tokenizer_path
from almanac.llm.harmonic_packing import (
    cut_harmonic_pieces,
    harmonic_manifest_job,
    pack_harmonically,
    assemble_padded_sequences,
    build_cut_table,
)
from tests.llm.support import (
    assert_passed_through,
    documents,
    edge_case_documents,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


@pytest.fixture(scope="module")
def tokenizer():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer))
    return lambda text: np.array(
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
        "<u4",
    )


def check_sequence_lengths(packed, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the piece lengths per sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id]) and offset + length <= capacity
        sequences[sequence_id].append(length)
    return list(sequences.values())


def test_packs_each_sample_token_exactly_once_with_low_padding(spark, ids_of):
    packed = harmonic_manifest_job(spark, get_sample_dir()).toArrow()
    assert packed.column_names == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    expected = {
        doc_id: ids_of(text)
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    token_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in collect_sorted_rows(packed):
        ids = expected[doc_id]
        assert (start, checksum, doc_tokens) == (
            token_counts[doc_id],
            zlib.crc32(ids[start : start + length]),
            len(ids),
        )
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert token_counts.total() > 0.99 * 2048 * len(
        check_sequence_lengths(packed, 2048)
    )


@pytest.mark.parametrize(
    ("capacity", "max_padding"), [(2048, 64), (2048, 0), (97, 3), (100, 100), (1, 0)]
)
def test_cut_table_greedily_covers_all_tokens_within_padding_limit(
    capacity, max_padding
):
    valid_lengths = [
        length
        for length in range(1, capacity)
        if capacity - capacity // length * length <= max_padding
    ]
    for n_tokens, lengths in enumerate(build_cut_table(capacity, max_padding).tolist()):
        assert sum(lengths) == n_tokens
        for offset, length in zip([0, *accumulate(lengths)], lengths):
            assert length == max(
                (
                    candidate
                    for candidate in valid_lengths
                    if candidate <= n_tokens - offset
                ),
                default=0,
            )


@pytest.mark.parametrize("n_tasks", [1, 9])
def test_fills_sequences_by_size_class_regardless_of_task_count(
    spark, monkeypatch, n_tasks
):
    monkeypatch.setattr(harmonic_packing, "_POOLED_TASKS", 3)
    rng = Random(0)
    lengths = [
        rng.choice([25, rng.randint(1, 100), rng.randint(1, 20)]) for _ in range(3000)
    ]
    pieces_df = spark.createDataFrame(
        [(length,) for length in lengths], "length int"
    ).repartition(n_tasks)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        packed = pack_harmonically(
            with_conflicting_columns(pieces_df, "pool", "offset"), capacity=100
        ).toArrow()
    assert_passed_through(packed)
    assert sorted(packed["length"].to_pylist()) == sorted(lengths)

    sequence_classes = [
        [100 // length for length in sequence]
        for sequence in check_sequence_lengths(packed, 100)
    ]
    full_sequence_counts = Counter(
        len(sequence)
        for sequence in sequence_classes
        if set(sequence) == {len(sequence)}
    )
    piece_counts = Counter(100 // length for length in lengths)
    assert full_sequence_counts == Counter(
        {size_class: count // size_class for size_class, count in piece_counts.items()}
    )
    assert len(sequence_classes) - full_sequence_counts.total() < len(piece_counts)


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer, ids_of):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents()), "length", "ids", "start"
    )
    packed_df = pack_harmonically(
        cut_harmonic_pieces(docs_df, tokenizer, capacity=100, max_padding=4),
        capacity=100,
    )
    sequences = {}
    for sequence_id, _, lengths, n_padding, ids in assemble_padded_sequences(
        packed_df, capacity=100, pad_id=7
    ).collect():
        sequences[sequence_id] = np.frombuffer(ids, "<u4").tolist()
        assert sequences[sequence_id][sum(lengths) :] == [7] * n_padding
        assert len(sequences[sequence_id]) == (
            sum(lengths) if sum(lengths).bit_count() == 1 else 100
        )
    actual = Counter(
        (row.doc_id, row.doc_tokens, position, token_id)
        for row in packed_df.collect()
        for position, token_id in enumerate(
            sequences[row.sequence_id][row.offset : row.offset + row.length], row.start
        )
    )
    encoded = [
        (doc_id, ids_of(text).tolist()) for doc_id, text in edge_case_documents()
    ]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark, tokenizer):
    packed_df = pack_harmonically(
        cut_harmonic_pieces(documents(spark, [(1, "one two three")]), tokenizer)
    )
    assert collect_sorted_rows(
        assemble_padded_sequences(packed_df), "lengths", "n_padding"
    ) == [([4], 0)]


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_harmonically(
            spark.createDataFrame([(0,), (None,), (11,), (10,)], "length long"),
            capacity=10,
        )


def test_empty_input(spark, tokenizer):
    assert (
        pack_harmonically(
            cut_harmonic_pieces(documents(spark, []), tokenizer)
        ).collect()
        == []
    )
