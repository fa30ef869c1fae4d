"""Load a SentencePiece BPE vocabulary into arrays. Memory use depends on the model file, not on the corpus."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

SPACE_MARK = "▁"

# Field numbers and enum values of the SentencePiece model format.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE, _SPACE_IS_SUFFIX, _BYTE_FALLBACK, _BEGIN_ID, _END_ID, _UNKNOWN_SURFACE = (
    3,
    24,
    35,
    41,
    42,
    44,
)
_CHARACTER_MAP, _ADDS_PREFIX, _TRIMS_SPACES, _ESCAPES_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of symbols into a single int64 key."""
    return (left.astype(np.int64) << 32) | right


@dataclass(frozen=True)
class PieceModel:
    """A BPE model. A *symbol* is a piece id, or ``n_pieces`` plus the code point of an out-of-vocabulary character."""

    surfaces: list[bytes]
    """The decoded bytes of each id, with ``SPACE_MARK`` replaced by a space."""
    is_normal: np.ndarray
    is_control: np.ndarray
    byte_ids: np.ndarray
    character_ids: dict[int, int]
    merge_keys: np.ndarray
    """Sorted keys of the symbol pairs that merge into a piece, followed by a sentinel greater than any key."""
    merge_ids: np.ndarray
    merge_ranks: np.ndarray
    """Merge priorities; lower ranks merge first. Pieces with equal scores have equal ranks."""
    joinable_keys: np.ndarray
    """Keys of the character pairs that are adjacent in at least one piece."""
    adds_prefix: bool
    begin_id: int
    end_id: int

    @property
    def n_pieces(self) -> int:
        return len(self.surfaces)

    @classmethod
    def load(cls, path: Path) -> PieceModel:
        """Load a ``.model`` file. The model must be BPE with byte fallback, no text normalization and no pieces that
        span words. Any other model raises ``ValueError`` rather than producing ids that differ from SentencePiece's.
        """
        fields = list(_iter_protobuf_fields(path.read_bytes()))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
        piece_types = np.array([piece.get(_KIND, _NORMAL) for piece in pieces])
        vocab = {texts[id_]: int(id_) for id_ in np.flatnonzero(piece_types == _NORMAL)}
        _validate_model_supported(trainer, normalizer, denormalizer, piece_types, vocab)

        surfaces = [
            text.encode() if piece_type == _NORMAL else b""
            for text, piece_type in zip(texts, piece_types)
        ]
        byte_ids = np.zeros(256, np.int32)
        for id_ in np.flatnonzero(piece_types == _BYTE):
            value = int(texts[id_].strip("<>"), 16)
            surfaces[id_], byte_ids[value] = bytes([value]), id_
        for id_ in np.flatnonzero(piece_types == _UNKNOWN):
            surfaces[id_] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())

        scores = np.array(
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
        )
        ranks = np.unique(-scores, return_inverse=True)[1]
        merges = sorted(
            (vocab[text[:split_pos]], vocab[text[split_pos:]], id_)
            for text, id_ in vocab.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in vocab and text[split_pos:] in vocab
        )
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        adjacent_pairs = sorted(
            {(vocab[a], vocab[b]) for text in vocab for a, b in zip(text, text[1:])}
        )
        return cls(
            surfaces=surfaces,
            is_normal=piece_types == _NORMAL,
            is_control=piece_types == _CONTROL,
            byte_ids=byte_ids,
            character_ids={
                ord(text): id_ for text, id_ in vocab.items() if len(text) == 1
            },
            merge_keys=np.append(pair_keys(left, right), np.iinfo(np.int64).max),
            merge_ids=np.append(merged, 0).astype(np.int32),
            merge_ranks=np.append(ranks[merged], 0).astype(np.int32),
            joinable_keys=pair_keys(
                *np.array(adjacent_pairs, np.int32).reshape(-1, 2).T
            ),
            adds_prefix=bool(normalizer.get(_ADDS_PREFIX, 1)),
            begin_id=trainer.get(_BEGIN_ID, 1),
            end_id=trainer.get(_END_ID, 2),
        )


def _validate_model_supported(
    trainer: dict,
    normalizer: dict,
    denormalizer: dict,
    piece_types: np.ndarray,
    vocab: dict,
) -> None:
    checks = {
        "is not BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "trims white space": normalizer.get(_TRIMS_SPACES, 1),
        "doesn't mark spaces before words": trainer.get(_SPACE_IS_SUFFIX)
        or not normalizer.get(_ESCAPES_SPACES, 1),
        "has user-defined or unused pieces": not np.isin(
            piece_types, (_NORMAL, _UNKNOWN, _CONTROL, _BYTE)
        ).all(),
        "has pieces that span words": any(" " in text.lstrip(" ") for text in vocab),
        "has pieces of unknown characters": not set("".join(vocab)) <= vocab.keys(),
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(
            f"This SentencePiece model isn't supported: it {', '.join(errors)}."
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value, shift, has_more = 0, 0, True
        while has_more:
            value |= (message[pos] & 0x7F) << shift
            pos, shift, has_more = pos + 1, shift + 7, message[pos] >= 0x80
        return value - 2**64 if value >= 2**63 else value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size
