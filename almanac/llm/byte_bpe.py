"""Tokenization that matches the tokenizers library for a ``.json`` file, but is several times faster for byte-level BPE.

Byte-level BPE never merges a visible character with the whitespace after it, so texts can be split there and each
distinct word encoded once. Common words are encoded by tiktoken with the same vocabulary. All other words fall back
to the tokenizers library.
"""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from almanac.llm.arrays import (
    encode_unique_words,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)

# The pre-tokenization regex used by byte-level tokenizers.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Whitespace followed by visible characters from long-established scripts, classified the same in all Unicode versions.
_COMMON_WORD_PATTERN = r"^[ \t\r\n]+[!-~\x{A1}-\x{52F}\x{2010}-\x{2027}\x{3001}-\x{30FF}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}]+$"
_MAX_COMMON_WORD_BYTES = 1024


class JsonTokenizer:
    """A tokenizer defined by a JSON file. The file is read on construction and the encoders are built lazily."""

    def __init__(self, file: Path) -> None:
        self._definition = file.read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = (
            _merge_ranks(self._definition, config)
            if _is_plain_byte_level(config)
            else None
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_rank(self) -> tuple[Encoding, np.ndarray]:
        token_lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        token_lengths[list(self._ranks.values())] = [
            len(token) for token in self._ranks
        ]
        return (
            Encoding(
                "ranks",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            ),
            token_lengths,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts without adding special tokens. Return the token ids and per-text offsets."""
        if self._ranks is None:
            return flatten_lists(self._by_library(texts))
        data, offsets = flatten_bytes(texts)
        spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
        # Split only after visible ASCII or a two-byte character from U+00C0 up, since none of those is whitespace.
        split_mask = np.zeros(len(data), bool)
        prev_byte = data[spaces - 1]
        lead_byte = data[spaces - 2]
        split_mask[spaces] = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        )
        return encode_unique_words(data, offsets, split_mask, self._encode_words)

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._library.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.large_string())
        is_common = np.asarray(pc.match_substring_regex(words, _COMMON_WORD_PATTERN))
        is_common = is_common & (
            np.asarray(pc.binary_length(words)) <= _MAX_COMMON_WORD_BYTES
        )
        for added_token in self._added:
            is_common &= ~np.asarray(pc.match_substring(words, added_token))

        # Tokens never span two concatenated common words, so one call can encode them all.
        encoding, token_lengths = self._by_rank
        data, offsets = flatten_bytes(words.filter(is_common))
        ids = np.array(encoding.encode_ordinary(data.tobytes().decode()), np.uint32)
        common_ids = list_array(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )
        indices = (
            np.where(
                is_common, np.cumsum(is_common), len(common_ids) + np.cumsum(~is_common)
            )
            - 1
        )
        return pa.concat_arrays(
            [common_ids, self._by_library(words.filter(~is_common))]
        ).take(indices)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _merge_ranks(tokenizer_json: str, config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for tiktoken, or return None if merging by lowest id might differ from the merge list.

    The two agree if ids increase in merge order and each token's text tokenizes to exactly that token.
    """
    added_tokens = {entry["content"] for entry in config["added_tokens"]}
    vocabulary = {
        token: id_
        for token, id_ in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    merge_ids = [
        vocabulary.get("".join(merge).replace(" ", ""), -1)
        for merge in config["model"]["merges"]
    ]
    model = Tokenizer.from_str(tokenizer_json).model

    # In the vocabulary, visible bytes map to themselves and all other bytes map to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    char_to_byte = {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
    if (
        np.all(np.diff([-1, *merge_ids]) > 0)
        and char_to_byte.keys() <= vocabulary.keys()
        and all(
            [part.id for part in model.tokenize(token)] == [id_]
            for token, id_ in vocabulary.items()
        )
    ):
        return {
            bytes(map(char_to_byte.get, token)): id_
            for token, id_ in vocabulary.items()
        }
    return None
