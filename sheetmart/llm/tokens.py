"""Exact BPE token counts, with a fast path for pre-tokens known to encode as a single token.

A vocabulary entry does not necessarily encode as one token, because the merge order may segment it
differently. Each entry is therefore verified by encoding it in isolation before the job starts.
Tasks look up the verified pre-tokens directly and run BPE merges only on the rest.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from sheetmart.llm.arrays import to_binary, from_binary, lengths_to_offsets
from sheetmart.llm.bpe import ID_TYPE, BpeMerger, PreTokenizer, vocab_string_to_bytes
from sheetmart.llm.tasks import Columns, cache_per_worker, with_text_columns
from sheetmart.llm.words import Words, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_REMEMBERED_WORDS, _REMEMBERED_CHARS = 300_000, 40
_SPACING_PROBE = " It's  1 2, a\tb\n\nc \u0301d\r\n's. . \v\fΣ é "


def tokenizer_path(name: str = DEFAULT_TOKENIZER, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full ``text``, without a shuffle.

    ``tokenizer_file`` is a byte-level BPE in the JSON format of the ``tokenizers`` library. Counts
    match that library's with no special tokens added, no truncation and no padding; a special
    token in the text counts as one token. Both counts are 0 for null or empty text. Duplicate rows
    are preserved, empty input yields no rows, and existing columns of the same name are replaced.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_file)

    def compute_counts(texts: pa.Array) -> Columns:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": get_encoder().count(texts),
        }

    return with_text_columns(docs, compute_counts, "n_bytes bigint, n_tokens bigint")


def shared_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], FastPathEncoder]:
    """Return a per-worker encoder getter. Broadcast size depends on the vocabulary, not the data."""
    config_json = Path(tokenizer_file).read_text(encoding="utf-8")
    single_token_ids = find_single_token_pretokens(Tokenizer.from_str(config_json))
    return cache_per_worker(
        spark,
        lambda: FastPathEncoder(Tokenizer.from_str(config_json), single_token_ids),
    )


def find_single_token_pretokens(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map each pre-token that encodes as exactly one token to its token id."""
    config = json.loads(tokenizer.to_str())
    model = tokenizer.model
    if (
        config["model"]["type"] != "BPE"
        or "ByteLevel" not in str(config["pre_tokenizer"])
        or model.dropout
        or model.continuing_subword_prefix
    ):
        raise ValueError(
            "expected a byte-level BPE without dropout or a subword prefix"
        )
    suffix = model.end_of_word_suffix or ""
    entries = {entry.removesuffix(suffix) for entry in config["model"]["vocab"]}
    encodings = ((entry, model.tokenize(entry)) for entry in entries)
    return {
        vocab_string_to_bytes(entry): tokens[0].id
        for entry, tokens in encodings
        if [token.value for token in tokens] == [entry + suffix]
    }


class FastPathEncoder:
    """Batch BPE encoder that skips merges for known single-token pre-tokens.

    If the tokenizer discards whitespace, the unit of encoding is the word. Each distinct word in a
    batch is encoded once, and the first words seen, which include nearly all frequent ones, are
    cached for later batches. For any other tokenizer, the unit is the full text.
    """

    def __init__(self, tokenizer: Tokenizer, single_token_ids: dict[bytes, int]):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._splitter = PreTokenizer(tokenizer)
        self._merger = BpeMerger(tokenizer)
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._whole_pieces = pa.array(single_token_ids, pa.binary())
        ids = np.fromiter(single_token_ids.values(), ID_TYPE)
        self._whole_ids = to_binary(ids, np.arange(len(ids) + 1))
        self._remembered: dict[str, bytes] = {}
        per_word_ids = b"".join(map(self._library_ids, _SPACING_PROBE.split()))
        self._drops_spaces = per_word_ids == self._library_ids(_SPACING_PROBE)

    def count(self, texts: pa.Array) -> np.ndarray:
        units = self._units(texts)
        n_bytes = units.totals(pc.binary_length(self._unit_ids(units.vocabulary)))
        return n_bytes // np.dtype(ID_TYPE).itemsize

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        units = self._units(texts)
        ids, offsets = from_binary(
            self._unit_ids(units.vocabulary).take(units.codes), ID_TYPE
        )
        return ids, offsets[units.offsets]

    def _units(self, texts: pa.Array) -> Words:
        if self._drops_spaces:
            return split_words(texts)
        return Words(texts, np.arange(len(texts)), np.arange(len(texts) + 1))

    def _unit_ids(self, units: pa.Array) -> pa.Array:
        strings = units.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._remembered.get, strings)), pa.binary())
        is_uncached = np.asarray(ids.is_null())
        has_special = np.zeros(len(units), bool)
        for special_token in self._specials:
            has_special |= np.asarray(pc.match_substring(units, special_token))
        is_plain = self._splitter.are_plain(units)
        for mask, encode in (
            (is_uncached & has_special, self._with_specials),
            (is_uncached & ~has_special & is_plain, self._plain),
            (is_uncached & ~has_special & ~is_plain, self._unusual),
        ):
            if mask.any():
                ids = pc.replace_with_mask(ids, mask, encode(strings[mask].tolist()))
        if (free_slots := _REMEMBERED_WORDS - len(self._remembered)) > 0:
            is_cacheable = is_uncached & (
                np.asarray(pc.utf8_length(units)) <= _REMEMBERED_CHARS
            )
            ids_to_cache = ids.filter(is_cacheable)[:free_slots].to_pylist()
            self._remembered.update(zip(compress(strings, is_cacheable), ids_to_cache))
        return ids

    def _plain(self, units: list[str]) -> pa.Array:
        return self._shortcut(*self._splitter.split_plain(units))

    def _unusual(self, units: list[str]) -> pa.Array:
        splits = list(map(self._splitter.split, units))
        pretokens = pa.array(chain.from_iterable(splits), pa.binary())
        return self._shortcut(
            pretokens, lengths_to_offsets(np.array(list(map(len, splits))))
        )

    def _with_specials(self, units: list[str]) -> pa.Array:
        return pa.array(map(self._library_ids, units), pa.binary())

    def _shortcut(self, pretokens: pa.Array, unit_offsets: np.ndarray) -> pa.Array:
        """Return each unit's token ids, looking up verified pre-tokens and merging the rest."""
        pretoken_ids = self._whole_ids.take(pc.index_in(pretokens, self._whole_pieces))
        needs_merge = pretoken_ids.is_null()
        unmatched = pretokens.filter(needs_merge).dictionary_encode()
        merged = self._merger.merge(unmatched.dictionary).take(unmatched.indices)
        ids, offsets = from_binary(
            pc.replace_with_mask(pretoken_ids, needs_merge, merged), ID_TYPE
        )
        return to_binary(ids, offsets[unit_offsets])

    def _library_ids(self, text: str) -> bytes:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()
