"""The two costly steps of a byte-level BPE tokenizer, for many strings at once.

Both give what the ``tokenizers`` library gives, and leave the rare cases to it.
"""

from __future__ import annotations

import json
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from sheetmart.llm.arrays import to_binary, from_binary, lengths_to_offsets

ID_TYPE = "<u4"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHAR = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    zip(_NON_PRINTABLE_BYTES, count(256))
)
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# "Plain" characters (Latin, Cyrillic, punctuation, kana and Han) normalize independently of context.
_NOT_PLAIN = "[^!-~¡-ɏЀ-ҁ‐-‧ぁ-ゖ一-龥]"
_WHITE_SPACE_TO_SPACE = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_PLAIN_NORMALIZERS = [{"type": "NFC"}, _WHITE_SPACE_TO_SPACE, {"type": "Lowercase"}]
_LONG_PIECE_BYTES = 48


def bytes_to_vocab_string(pretoken: bytes) -> str:
    """Convert a pre-token's bytes to the vocabulary's byte-level alphabet."""
    return pretoken.decode("latin-1").translate(_BYTE_TO_CHAR)


def vocab_string_to_bytes(vocab_string: str) -> bytes:
    return vocab_string.translate(_CHAR_TO_BYTE).encode("latin-1")


class PreTokenizer:
    """Normalizes words and splits them into pre-tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._pattern = _plain_pattern(json.loads(tokenizer.to_str()))

    def are_plain(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words eligible for the ``split_plain`` fast path."""
        if self._pattern is None:
            return np.zeros(len(words), bool)
        return ~np.asarray(pc.match_substring_regex(words, _NOT_PLAIN))

    def split_plain(self, words: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and each word's offset into it."""
        matches = pa.array(
            self._pattern.findall(" ".join([*words, ""]).lower()), pa.string()
        )
        is_space = np.asarray(pc.equal(matches, " "))
        word_ends = np.flatnonzero(is_space) - np.arange(len(words))
        return matches.filter(~is_space).cast(pa.binary()), np.append(0, word_ends)

    def split(self, text: str) -> list[bytes]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [
            vocab_string_to_bytes(pretoken)
            for pretoken, _ in self._splitter.pre_tokenize_str(normalized)
        ]


def _plain_pattern(config: dict) -> regex.Pattern | None:
    """Return the split regex if the tokenizer only extracts its matches from lowercased text."""
    if (config["normalizer"] or {}).get("normalizers") != _PLAIN_NORMALIZERS:
        return None
    match config["pre_tokenizer"].get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return regex.compile(f" |{pattern}")
    return None


class BpeMerger:
    """Applies BPE merges to pre-tokens."""

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = bytes_to_vocab_string(bytes(range(256)))
        self._model = tokenizer.model
        self._inner_ids = np.array([vocabulary[char] for char in alphabet])
        self._final_ids = np.array([vocabulary[char + suffix] for char in alphabet])
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in model["merges"]]
        )
        pairs = [
            vocabulary[left] << 32 | vocabulary[right]
            for left, right in model["merges"]
        ]
        self._never = len(pairs)
        self._ranks = np.append(np.argsort(pairs), self._never)
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)

    def merge(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each non-empty pre-token as a binary column."""
        is_long = pc.greater(pc.binary_length(pretokens), _LONG_PIECE_BYTES)
        merged = self._merge_in_step(pc.if_else(is_long, b".", pretokens))
        token_lists = (
            self._model.tokenize(bytes_to_vocab_string(pretoken))
            for pretoken in pretokens.filter(is_long).to_pylist()
        )
        long_ids = [
            np.array([token.id for token in tokens], ID_TYPE).tobytes()
            for tokens in token_lists
        ]
        return pc.replace_with_mask(merged, is_long, pa.array(long_ids, pa.binary()))

    def _merge_in_step(self, pretokens: pa.Array) -> pa.Array:
        """Run vectorized BPE, merging each pre-token's leftmost lowest-rank pair until none remain."""
        data, offsets = from_binary(pretokens, np.uint8)
        last_byte_positions = offsets[1:] - 1
        symbols = self._inner_ids[data]
        symbols[last_byte_positions] = self._final_ids[data[last_byte_positions]]
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[last_byte_positions] = self._never

        keep_mask = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols))
        lengths = np.diff(offsets)
        while len(lengths):
            active_offsets = lengths_to_offsets(lengths)
            best_pairs = np.minimum.reduceat(
                ranks[positions] << 32 | np.arange(len(positions)), active_offsets[:-1]
            )
            can_merge = best_pairs >> 32 != self._never
            merge_indices = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[positions[merge_indices]] = self._merged_ids[
                best_pairs[can_merge] >> 32
            ]
            ranks[positions[merge_indices]], keep_mask[positions[merge_indices + 1]] = (
                self._never,
                False,
            )
            with_left_neighbor = merge_indices[
                merge_indices > active_offsets[:-1][can_merge]
            ]
            with_right_neighbor = merge_indices[
                merge_indices + 2 < active_offsets[1:][can_merge]
            ]
            left_positions = positions[
                np.concatenate([with_left_neighbor - 1, with_right_neighbor])
            ]
            right_positions = positions[
                np.concatenate([with_left_neighbor, with_right_neighbor + 2])
            ]
            ranks[left_positions] = self._rank(
                symbols[left_positions], symbols[right_positions]
            )
            active_mask = np.repeat(can_merge, lengths)
            active_mask[merge_indices + 1] = False
            positions = positions[active_mask]
            lengths = lengths[can_merge] - 1
        return to_binary(
            symbols[keep_mask].astype(ID_TYPE), lengths_to_offsets(keep_mask)[offsets]
        )

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids << 32 | right_ids
        candidates = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[candidates] == pairs, self._ranks[candidates], self._never
        )
