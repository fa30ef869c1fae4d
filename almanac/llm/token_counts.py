"""Exact token counts for documents of any length, using overlap resynchronisation.

Long texts are split into overlapping chunks that are encoded in separate tasks. An encoding may be wrong near a chunk
boundary, so adjacent chunks are spliced at a *unit* that both produced at identical offsets within their overlap. This
guarantees an exact result:

- For SentencePiece BPE, a unit is a piece. A sequence of pieces is the encoding of its text if and only if every
  adjacent pair is the encoding of that pair's text, because the first merge across any boundary would also occur
  within that pair. Every pair in the spliced sequence comes from one of the two encodings.
- For a ``tokenizers`` file, a unit is a pre-tokenizer word. Words are encoded independently, and the scan for words
  restarts at the end of each one.

If any overlap has no matching unit, the text is re-encoded with wider overlaps.
"""

from __future__ import annotations

from functools import cached_property, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from almanac.llm.arrays import lengths_to_offsets, run_start_mask
from almanac.llm.corpus import (
    read_documents,
    text_or_empty,
    resolve_tokenizer_path,
    unique_column_name,
    sanitize_utf8,
)
from almanac.llm.piece_model import PieceModel
from almanac.session import checkpoint

_CHUNK_GROWTH_FACTOR = 8
# Only the units in the middle of a wide overlap are compared. If none of them matches, the overlap is widened.
_OFFERED_CHARACTERS = 4096
_CHUNK_TYPE = (
    "struct<n_tokens: bigint, head: map<bigint, bigint>, tail: map<bigint, bigint>>"
)
_UNITS_TYPE = pa.map_(pa.int64(), pa.int64())

# A text's token count, followed by each unit's start and end character offsets and its number of preceding tokens.
Units = tuple[int, np.ndarray, np.ndarray, np.ndarray]


class PieceEncoder:
    """Encoder backed by ``sentencepiece``. The processor is loaded lazily on first use."""

    margin = 1

    def __init__(self, file: Path) -> None:
        model = PieceModel.load(file)
        self._proto = file.read_bytes()
        self._prefix_width = int(model.adds_prefix)
        self._widths = np.array(
            [sum(byte & 0xC0 != 0x80 for byte in surface) for surface in model.surfaces]
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def units(self, text: str) -> Units:
        widths = self._widths[np.array(self._processor.encode(text), np.int64)]
        offsets = lengths_to_offsets(widths) - self._prefix_width
        first_tokens = np.flatnonzero(widths)
        return (
            len(widths),
            offsets[first_tokens],
            offsets[first_tokens + 1],
            first_tokens,
        )


class WordEncoder:
    """Encoder backed by ``tokenizers``. The tokenizer is loaded lazily on first use."""

    def __init__(self, file: Path) -> None:
        self._definition = file.read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def margin(self) -> int:
        """Minimum distance from a unit to a chunk boundary, to avoid truncated special tokens and regex lookahead."""
        return 4 + max(
            (
                len(token.content)
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
            default=0,
        )

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def units(self, text: str) -> Units:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(encoding.offsets, np.int64).reshape(-1, 2)
        first_tokens = np.flatnonzero(run_start_mask(np.array(encoding.word_ids)))
        last_tokens = np.append(first_tokens, len(spans))[1:] - 1
        return len(spans), spans[first_tokens, 0], spans[last_tokens, 1], first_tokens


Encoder = PieceEncoder | WordEncoder


def count_tokens(
    docs: DataFrame, tokenizer: Path, chunk_bytes: int = 32768, overlap_bytes: int = 256
) -> DataFrame:
    """Add ``n_tokens``: the full text's token count under a ``.model`` or ``.json`` tokenizer, adding no special ids.

    Texts that fit in one chunk are counted without a shuffle. Null or empty texts have zero tokens. Document ids are
    not used, so they may be null or duplicated. Empty input gives empty output, and other columns pass through.
    """
    if min(chunk_bytes, overlap_bytes) < 1:
        raise ValueError("Chunks and overlaps need a positive size.")
    encoder = (
        PieceEncoder(tokenizer)
        if tokenizer.suffix == ".model"
        else WordEncoder(tokenizer)
    )

    @F.arrow_udf("long")
    def count_udf(texts: pa.Array) -> pa.Array:
        return pa.array([encoder.count(text.as_py()) for text in texts], pa.int64())

    is_long = F.octet_length(text_or_empty()) > chunk_bytes + overlap_bytes
    key_col = unique_column_name(docs, "key")
    total_col = unique_column_name(docs, "total")
    long_docs = docs.filter(is_long).withColumn(
        key_col, F.coalesce(F.sha2("text", 256), F.lit(""))
    )
    texts = long_docs.select(
        F.col(key_col).alias("key"), sanitize_utf8().cast("binary").alias("data")
    )
    totals = _count_long_texts(texts, encoder, chunk_bytes, overlap_bytes).toDF(
        key_col, total_col
    )
    return (
        docs.filter(~is_long)
        .withColumn("n_tokens", count_udf(sanitize_utf8()))
        .unionByName(
            long_docs.join(totals, key_col)
            .withColumn("n_tokens", F.col(total_col))
            .drop(key_col, total_col)
        )
    )


def _count_long_texts(
    texts: DataFrame, encoder: Encoder, stride: int, overlap: int
) -> DataFrame:
    """Return ``(key, n_tokens)``, retrying with wider overlaps until chunks align or one chunk covers the text."""
    attempts, pending = [], texts
    while True:
        # A chunk's head and tail overlaps must be disjoint, or its splice points could be out of order.
        stride = max(stride, overlap)
        attempts.append(
            checkpoint(
                _merge_chunk_counts(_encode_chunks(pending, encoder, stride, overlap))
            )
        )
        unaligned = attempts[-1].filter("n_tokens IS NULL")
        if unaligned.isEmpty():
            return reduce(DataFrame.union, attempts).filter("n_tokens IS NOT NULL")
        pending = texts.join(unaligned, "key", "left_semi")
        overlap = overlap * _CHUNK_GROWTH_FACTOR


def _encode_chunks(
    texts: DataFrame, encoder: Encoder, stride: int, overlap: int
) -> DataFrame:
    @F.arrow_udf(_CHUNK_TYPE)
    def encode_udf(chunks: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [("n_tokens", pa.int64()), ("head", _UNITS_TYPE), ("tail", _UNITS_TYPE)]
        )
        return pa.array(
            [
                _encode_chunk(chunk.as_py(), encoder, stride, overlap)
                for chunk in chunks
            ],
            result_type,
        )

    n_chunks = F.greatest(F.ceil((F.length("data") - overlap) / stride), F.lit(1))
    chunks = F.transform(
        F.sequence(F.lit(0), n_chunks - 1),
        lambda index: F.substring(
            "data",
            index * stride + 1,
            F.least(F.lit(stride + overlap), F.length("data")),
        ),
    )
    # The distinct() shuffle spreads a text's chunks across tasks, and duplicate texts are deduplicated map-side.
    return (
        texts.select("key", F.posexplode(chunks).alias("number", "chunk"))
        .distinct()
        .select("key", "number", encode_udf("chunk").alias("encoded"))
        .select("key", "number", "encoded.*")
    )


def _encode_chunk(
    chunk: bytes, encoder: Encoder, stride: int, overlap: int
) -> tuple[int, list, list]:
    """Return a chunk's token count and, for each overlap, its units' relative spans and preceding token counts."""
    # Slicing by bytes may leave a partial character at either end. The adjacent chunk drops the same bytes.
    text, head, tail = (
        part.decode(errors="ignore")
        for part in (chunk, chunk[:overlap], chunk[stride:])
    )
    n_tokens, starts, ends, n_before = encoder.units(text)

    def find_splice_candidates(offset: int, width: int) -> list[tuple[int, int]]:
        margin = max(encoder.margin, (width - _OFFERED_CHARACTERS) // 2)
        is_candidate = (
            (starts >= offset + margin)
            & (ends <= offset + width - margin)
            & (starts < ends)
        )
        packed_spans = (starts[is_candidate] - offset) << 32 | (
            ends[is_candidate] - offset
        )
        return list(
            dict(zip(packed_spans.tolist(), n_before[is_candidate].tolist())).items()
        )

    return (
        n_tokens,
        find_splice_candidates(0, len(head)),
        find_splice_candidates(len(text) - len(tail), len(tail)),
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return ``(key, n_tokens)``, with a null count if any two adjacent chunks have no splice point.

    Each window partition holds one text's chunks, so it is bounded by the maximum size of a column value.
    """
    splice_point = F.array_max(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    partial_count = F.when(F.isnull("next_head"), F.col("n_tokens")).otherwise(
        F.try_element_at("tail", splice_point)
        - F.try_element_at("next_head", splice_point)
    )
    return (
        chunks.withColumn(
            "next_head",
            F.lead("head").over(Window.partitionBy("key").orderBy("number")),
        )
        .select("key", partial_count.alias("share"))
        .groupBy("key")
        .agg(F.when(F.count("share") == F.count("*"), F.sum("share")).alias("n_tokens"))
    )


def count_tokens_job(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length ``limit``."""
    docs = read_documents(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    return count_tokens(docs, resolve_tokenizer_path(tokenizer)).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
