"""Compression-based language identification.

A Zstandard raw-content dictionary is built for each language from the words in labelled examples.
Each text is compressed with every dictionary and assigned the language with the smallest output.
Predictions with a low margin are marked as rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from sheetmart.llm.tasks import (
    Columns,
    map_partitions,
    cache_per_worker,
    settle,
    iter_sorted_groups,
    text_or_empty,
    with_text_columns,
)

UNDETERMINED = "und"
MAX_MODEL_BYTES = 64 * 2**20

# Compress segments independently, or a long text would soon match itself instead of the dictionary.
_SEGMENT_BYTES = 2048
_LEVEL, _SHORTEST_MATCH = 6, 4
_COMPRESSED = 2
_LITERAL_SIZE_BITS = (10, 10, 14, 18)
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
_LETTER = r"\p{L}"


def learn_dictionaries(
    labelled: DataFrame,
    sample_docs: int = 1000,
    excerpt_chars: int = 2048,
    dictionary_bytes: int = 256 * 2**10,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from a bounded sample of its ``text``.

    Each language's rows are hashed by text into ``sample_docs`` buckets, which spreads a dominant
    language across many tasks. Each bucket contributes ``excerpt_chars`` characters from the middle
    of one text. Rows with a null ``lang`` or no letters are ignored, and lines are deduplicated.
    Raises ``ValueError`` if the total dictionary size exceeds ``MAX_MODEL_BYTES``.
    """
    text = text_or_empty()
    excerpt_start = greatest((length(text) - excerpt_chars) / 2, lit(0)).cast("int") + 1
    examples = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).select(
        col("lang").cast("string"),
        xxhash64("text").alias("draw"),
        substring(text, excerpt_start, excerpt_chars).alias("excerpt"),
    )
    buckets = examples.groupBy("lang", pmod("draw", lit(sample_docs)))
    sample = buckets.agg(min_by("excerpt", "draw").alias("excerpt")).select(
        "lang", "excerpt"
    )

    def build_dictionaries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for lang, parts in iter_sorted_groups(batches, "lang"):
            excerpts = (
                excerpt for part in parts for excerpt in part["excerpt"].to_pylist()
            )
            yield {
                "lang": [lang],
                "content": [_build_dictionary(excerpts)[-dictionary_bytes:]],
            }

    sorted_sample = sample.repartition("lang").sortWithinPartitions("lang")
    model = settle(
        map_partitions(sorted_sample, build_dictionaries, "lang string, content binary")
    )
    size = (
        model.agg(F.sum(octet_length("lang") + octet_length("content"))).first()[0] or 0
    )
    if size > MAX_MODEL_BYTES:
        raise ValueError(f"the dictionaries take {size} bytes; lower dictionary_bytes")
    return {lang: bytes(content) for lang, content in sorted(model.collect())}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.03
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns based only on each full ``text``.

    ``score`` is the fraction of compressed bytes (0 to 1) that the best language saves over the
    second best, or over an empty dictionary if there is only one language. Rows scoring below
    ``min_margin`` are ``rejected``, but ``lang_pred`` still holds the top prediction. Ties are
    broken by language name.

    Texts that are null or have no letters are labelled ``und``, scored 0 and rejected, as are all
    texts if there are no dictionaries. Duplicate rows are preserved, empty input gives empty
    output, and existing columns with the output names are overwritten. No shuffle is required.
    """
    languages = sorted(dictionaries)
    contents = [dictionaries[lang] for lang in languages]
    candidates = contents if len(contents) > 1 else [*contents, b""]
    get_compressors = cache_per_worker(
        docs.sparkSession, lambda: list(map(_build_compressor, candidates))
    )

    def predict(text: str) -> tuple[str, float, bool]:
        if not languages or not regex.search(_LETTER, text):
            return UNDETERMINED, 0.0, True
        sizes = _compressed_sizes(_normalize_text(text), get_compressors())
        best_idx = int(np.argmin(sizes[: len(languages)]))
        margin = max(0.0, 1 - sizes.pop(best_idx) / min(sizes))
        return languages[best_idx], margin, margin < min_margin

    def predict_batch(texts: pa.Array) -> Columns:
        return dict(
            zip(
                ("lang_pred", "score", "rejected"),
                zip(*map(predict, texts.to_pylist())),
            )
        )

    return with_text_columns(
        docs, predict_batch, "lang_pred string, score double, rejected boolean"
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase and replace each run of ASCII non-letters (no language signal) with a space."""
    return b" ".join([b"", *text.lower().encode().translate(_TO_SPACES).split(), b""])


def _build_dictionary(excerpts: Iterable[str]) -> bytes:
    """Join the distinct words, most frequent last, where matches take the fewest bits to encode."""
    lines = {line for excerpt in excerpts for line in excerpt.split("\n")}
    counts = Counter(
        word for line in lines for word in set(_normalize_text(line).split())
    )
    return b" ".join([b"", *sorted(counts, key=lambda word: (counts[word], word)), b""])


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_SEGMENT_BYTES,
        dict_size=2**18,
        min_match=_SHORTEST_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    data: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    segments = [
        data[i : i + _SEGMENT_BYTES] for i in range(0, len(data), _SEGMENT_BYTES)
    ]
    return [
        sum(map(_frame_size, map(compressor.compress, segments)))
        for compressor in compressors
    ]


def _frame_size(frame: bytes) -> int:
    """Return a single-block frame's size as if its literals were not Huffman-coded (RFC 8878).

    Huffman-coded literals can be smaller than a short match, so a dictionary in another script
    could otherwise score best by matching nothing.
    """
    block_type = frame[2] >> 1 & 3
    literals_header = int.from_bytes(frame[5:10], "little")
    if block_type != _COMPRESSED or literals_header & 3 != _COMPRESSED:
        return len(frame)
    size_limit = 1 << _LITERAL_SIZE_BITS[literals_header >> 2 & 3]
    compressed_size, regenerated_size = divmod(literals_header >> 4, size_limit)
    return len(frame) - compressed_size % size_limit + regenerated_size
