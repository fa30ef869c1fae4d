"""Check that encoding, decoding and token counts match the reference tokenizer libraries."""

import hashlib
from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from almanac.llm.byte_bpe import JsonTokenizer
from almanac.llm.corpus import resolve_tokenizer_path
from almanac.llm.piece_model import PieceModel
from almanac.llm.pieces import decode_pieces, encode_pieces, piece_round_trip_job
from almanac.llm.token_counts import count_tokens, count_tokens_job
from tests.llm.support import (
    assert_passed_through,
    documents,
    edge_case_documents,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *"aaeth .,'-=_019\n\t\r\0\x1c\x85\xa0▁é́ß住😀𐍈 　�",
    *(
        "  ",
        " " * 17,
        "\n\n",
        "'s",
        "'ll",
        "the",
        "tion",
        "ISTANBUL",
        "<s>",
        "</s>",
        "<0x41>",
        "<|endoftext|>",
    ),
]


@cache
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECES)))


@cache
def model():
    return PieceModel.load(resolve_tokenizer_path(PIECES))


@cache
def encoder(name):
    if name == PIECES:
        return library().encode
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def generate_random_texts(n_texts, max_fragments):
    """Generate synthetic texts by concatenating random edge-case fragments."""
    rng = Random(max_fragments)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(n_texts)
    ]


def runs(length):
    units = (" ", "a", "=", "ab", "the", "住", "😀", "1", "\n")
    return [prefix + unit * length for unit in units for prefix in ("", "x ")]


def test_sample_documents_round_trip_matches_sentencepiece(spark):
    def summarize(text):
        ids = library().encode(text, add_eos=True)
        parts = " ".join(map(str, ids)), library().decode(ids)
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    expected = [
        (id_, *summarize(text))
        for id_, text in sorted(read_sample_rows("documents", "doc_id", "text"))
    ]
    assert (
        collect_sorted_rows(piece_round_trip_job(spark, get_sample_dir())) == expected
    )


def test_encode_pieces_matches_sentencepiece_on_edge_cases(spark):
    pieces = [library().id_to_piece(id_) for id_ in range(0, model().n_pieces, 5)]
    texts = [
        *generate_random_texts(2000, 20),
        *runs(37),
        *runs(3000),
        " " * 100_000,
        *pieces,
        "".join(pieces).replace("▁", ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_documents(), *enumerate(texts)]), "ids"
    )
    result = encode_pieces(docs, model(), add_begin=True, add_end=True).toArrow()
    texts = [text or "" for text in result["text"].to_pylist()]
    assert result["ids"].to_pylist() == library().encode(
        texts, add_bos=True, add_eos=True
    )
    assert len(texts) == docs.count()
    assert_passed_through(result)


def test_decode_pieces_handles_arbitrary_ids(spark):
    rng = Random(0)
    byte_fallback_ids = [
        library().piece_to_id(f"<0x{byte:02X}>") for byte in " é▁😀".encode()
    ]
    common_ids = [
        0,
        1,
        2,
        *byte_fallback_ids,
        *map(library().piece_to_id, ("▁", "▁▁", "▁the", "in")),
    ]
    id_lists = [
        rng.choices([*common_ids, rng.randrange(32000)], k=rng.randint(1, 7))
        for _ in range(4000)
    ]
    result = decode_pieces(
        spark.createDataFrame(
            pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
        ),
        model(),
    )
    assert [
        row for row in result.collect() if row.decoded != library().decode(row.ids)
    ] == []

    edge_case_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 10**6, common_ids[-2]],)], "ids array<int>"
    )
    assert collect_sorted_rows(decode_pieces(edge_case_df, model()), "decoded") == [
        ("",),
        ("",),
        ("the",),
    ]


def test_load_rejects_non_bpe_model(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="is not BPE"):
        PieceModel.load(tmp_path / "empty.model")


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_json_tokenizer_ids_match_reference_library(name):
    code_points = [
        *range(0x600),
        *range(0x2000, 0x2070),
        *range(0x3000, 0x3100),
        *range(0x3100, 0xD800, 97),
    ]
    texts = [
        *generate_random_texts(3000, 20),
        *runs(2000),
        *(f"x a{char}1{char}! {char}  y" for char in map(chr, code_points)),
    ]
    ids, offsets = JsonTokenizer(resolve_tokenizer_path(name)).encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(encoder(name), texts)
    )


def test_sample_document_token_counts_match_sentencepiece(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    counts = [
        (id_, len(text.encode()), len(library().encode(text))) for id_, text in rows
    ]
    assert collect_sorted_rows(count_tokens_job(spark, get_sample_dir())) == sorted(
        (*row, row[2] > 4096) for row in counts
    )


@pytest.mark.parametrize("name", [PIECES, BYTES, WORDS])
def test_token_counts_are_independent_of_chunk_boundaries(spark, name):
    rows = [
        *edge_case_documents(),
        *enumerate([*generate_random_texts(300, 300), *runs(1500)]),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens")
    overlap = 9 if name == PIECES else 60
    result = count_tokens(
        docs, resolve_tokenizer_path(name), chunk_bytes=101, overlap_bytes=overlap
    ).toArrow()
    assert Counter(collect_sorted_rows(result, "doc_id", "n_tokens")) == Counter(
        (id_, len(encoder(name)(text or ""))) for id_, text in rows
    )
    assert_passed_through(result)


def test_empty_input_and_null_text(spark):
    for rows in ([], [(1, None)]):
        docs = documents(spark, rows)
        assert collect_sorted_rows(
            count_tokens(docs, resolve_tokenizer_path(PIECES)), "n_tokens"
        ) == [(0,)] * len(rows)
        assert collect_sorted_rows(
            decode_pieces(encode_pieces(docs, model()), model()), "ids", "decoded"
        ) == [([], "")] * len(rows)
