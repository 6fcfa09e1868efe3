"""Detect benchmark contamination in documents using approximate string matching.

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``k`` edits leaves at
least ``m + 1 - q * (k + 1)`` of its q-grams intact, on ``k + 1`` adjacent diagonals. Each item's
q-grams are indexed once, with their positions. Its passages, which start at every character, are
scanned as sliding windows over overlapping diagonal bands, and only those whose shared q-gram count
meets this bound are aligned. The filter has no false negatives. See Rasmussen, Stoye and Myers,
"Efficient q-Gram Filters for Finding All epsilon-Matches over a Given Length" (2006).

The corpus is never shuffled. The benchmark is sent to the tasks in blocks of bounded size, with one
pass over the corpus per block.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from sheetmart.llm.arrays import (
    slice_by_weight,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    find_run_starts,
)
from sheetmart.llm.tasks import (
    Columns,
    map_text_slices,
    cache_per_worker,
    settle,
    text_or_empty,
    with_text_columns,
)

_MATCHES = "array<struct<start: bigint, end: bigint, item_id: bigint, edits: int>>"
_SECTIONS = "array<struct<text: string, starts: array<int>, lengths: array<int>>>"
_GAP, _SPACE = 0, ord(" ")
_NORMALIZATION_TABLE_SIZE = 0x20000
_SECTION_CHARS = 2**16
_HITS_AT_ONCE = 2**20
_BANDS_AT_ONCE = 2**14
_ROWS_AT_ONCE = 12


@dataclass(frozen=True)
class MatchRule:
    """Criteria for a contamination match.

    A passage is any window of ``passage_chars`` characters in a benchmark item, or any shorter
    window of ``passage_words`` words. An item shorter than ``passage_chars`` is itself a passage.
    Passages under ``min_chars`` are ignored as too short to indicate copying. A match may have up
    to ``error_rate`` edits per character, capped so that at least one of the passage's q-grams
    stays intact.
    """

    passage_chars: int = 100
    passage_words: int = 13
    min_chars: int = 24
    error_rate: float = 0.08
    q: int = 10

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars
            and self.passage_words >= 1
        ):
            raise ValueError(
                "expected 1 <= q <= min_chars <= passage_chars and 1 <= passage_words"
            )

    def edit_budget(self, length: int) -> int:
        return min(int(round(self.error_rate * length, 9)), length // self.q - 1)

    def passages(self, item: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending start offsets and the lengths of a normalized item's passages."""
        window_size = min(self.passage_chars, len(item))
        window_starts = np.arange(len(item) - window_size + 1)
        word_starts = np.flatnonzero(_code_points(f" {item} ") == _SPACE)
        span_starts = word_starts[: -self.passage_words]
        span_lengths = word_starts[self.passage_words :] - 1 - span_starts
        starts = np.append(window_starts, span_starts[span_lengths < window_size])
        lengths = np.append(
            np.full(len(window_starts), window_size),
            span_lengths[span_lengths < window_size],
        )
        order = np.argsort(starts, kind="stable")
        order = order[lengths[order] >= self.min_chars]
        return starts[order], lengths[order]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_passages: int = 40_000,
) -> DataFrame:
    """Search each full ``text`` and add its benchmark ``matches`` and a ``contaminated`` flag.

    ``benchmark`` has ``item_id`` and ``text`` columns. Before comparison, texts are lowercased and
    each run of whitespace, punctuation and symbols is collapsed to one space. A match has ``start``
    and ``end`` code point offsets in the original document, the ``item_id`` and the number of
    ``edits``. An item's passages that overlap in the document are merged into one match with the
    lowest edit count, so a match may extend past a partial quote by up to the edit budget.
    Duplicate items are reported under their lowest ID. Very long items are matched separately for
    each section of 65,536 characters.

    Null and empty texts on either side never match, and an empty benchmark flags no documents.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with the
    output names are overwritten. Each task holds a benchmark block equivalent to roughly
    ``block_passages`` non-overlapping full-length passages, at 4 KB each.
    """
    sections = settle(_sections(benchmark, rule))
    (n_chars,) = sections.agg(F.sum(F.length("text"))).first()
    n_blocks = ceil((n_chars or 0) / (block_passages * rule.passage_chars))
    result = docs.withColumn("matches", array().cast(_MATCHES))
    for block_id in range(n_blocks):
        block = sections.filter(
            pmod(xxhash64("text"), lit(n_blocks)) == block_id
        ).toArrow()
        if len(block):
            result = _append_block_matches(
                settle(result) if block_id else result, block, rule
            )
    return result.withColumn("contaminated", size("matches") > 0)


def _sections(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each section's ``item_id``, normalized ``text``, passage ``starts`` and ``lengths``."""

    def normalize_items(items: pa.RecordBatch) -> Columns:
        texts = _NormalizedTexts(
            items["text"].to_pylist(), _build_normalization_table(), gap=1
        ).strings()
        return {"item_id": items["item_id"], "text": texts}

    def split_items(items: pa.RecordBatch) -> Columns:
        sections = [
            list(_split_into_sections(text, rule)) for text in items["text"].to_pylist()
        ]
        return {"item_id": items["item_id"], "sections": sections}

    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    normalized = map_text_slices(items, normalize_items, "item_id bigint, text string")
    deduplicated = normalized.groupBy("text").agg(F.min("item_id").alias("item_id"))
    sections = map_text_slices(
        deduplicated, split_items, f"item_id bigint, sections {_SECTIONS}"
    )
    return sections.select("item_id", inline("sections"))


def _split_into_sections(item: str, rule: MatchRule) -> Iterator[Columns]:
    """Yield sections of bounded size, overlapping so that every passage fits entirely in one.

    Passages are deduplicated within a section, keeping the first occurrence.
    """
    starts, lengths = rule.passages(item)
    for low, high in pairwise(
        [*find_run_starts(starts // _SECTION_CHARS), len(starts)]
    ):
        unique_passages: dict[str, tuple[int, int]] = {}
        for start, length in zip(starts[low:high].tolist(), lengths[low:high].tolist()):
            unique_passages.setdefault(item[start : start + length], (start, length))
        offsets, sizes = np.array(list(unique_passages.values())).T
        text = item[offsets[0] : (offsets + sizes).max()]
        yield {
            "text": text,
            "starts": (offsets - offsets[0]).tolist(),
            "lengths": sizes.tolist(),
        }


def _append_block_matches(
    docs: DataFrame, block: pa.Table, rule: MatchRule
) -> DataFrame:
    get_index = cache_per_worker(docs.sparkSession, lambda: _PassageIndex(block, rule))

    def search(texts: pa.Array) -> Columns:
        return {"contaminated": get_index().search(texts.to_pylist())}

    # Use "contaminated" as a temporary column: it is overwritten anyway, so it avoids collisions.
    searched = with_text_columns(docs, search, f"contaminated {_MATCHES}")
    matches = sort_array(array_union("matches", "contaminated"))
    return searched.withColumn("matches", matches).drop("contaminated")


def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that lowercases letters, marks and digits and maps the rest to space."""
    chars = map(chr, range(_NORMALIZATION_TABLE_SIZE))
    normalized = (
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in chars
    )
    return _code_points("".join(normalized))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class _NormalizedTexts:
    """Normalized texts in one array, each surrounded by ``gap`` sentinels that never match."""

    def __init__(self, texts: list[str], table: np.ndarray, gap: int):
        raw = _code_points((" " * gap).join(["", *texts, ""]))
        gap_starts = lengths_to_offsets(np.array([len(text) + gap for text in texts]))
        chars = np.where(raw < len(table), table.take(raw, mode="clip"), raw)
        chars[gap_starts[:, None] + np.arange(gap)] = _GAP
        self._kept = np.ones(len(chars), bool)
        self._kept[1:] = (chars[1:] != _SPACE) | (chars[:-1] != _SPACE)
        self._text_starts = gap_starts[:-1] + gap
        self.chars = chars[self._kept]

    def strings(self) -> list[str]:
        """Return the normalized texts as strings. Requires ``gap=1``."""
        parts = self.chars.tobytes().decode("utf-32-le").split(chr(_GAP))
        return [part.strip(" ") for part in parts[1:-1]]

    def locate(self, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
        """Map each span of ``chars`` to ``(text index, start, end)`` in the original texts."""
        raw_offsets = np.flatnonzero(self._kept) if spans else None
        for start, end in spans:
            span_offsets = raw_offsets[start:end][self.chars[start:end] != _GAP]
            text_idx = (
                int(np.searchsorted(self._text_starts, span_offsets[0], "right")) - 1
            )
            first, last = span_offsets[[0, -1]] - self._text_starts[text_idx]
            yield text_idx, int(first), int(last) + 1


def _qgram_hashes(chars: np.ndarray, q: int) -> np.ndarray:
    """Hash each q-gram along the last axis to 32 bits. Collisions only add extra candidate hits."""
    n_grams = chars.shape[-1] - q + 1
    hashes = np.zeros((*chars.shape[:-1], n_grams), np.uint32)
    for offset in range(q):
        hashes += chars[..., offset : offset + n_grams]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


class _PassageIndex:
    """Inverted q-gram index over the passages in one block of concatenated sections.

    A diagonal is a text position minus a block position. Band ``b`` covers ``2 * step`` diagonals
    starting at ``b * step``, so any alignment within the edit budget fits in a single band.
    """

    def __init__(self, block: pa.Table, rule: MatchRule):
        self._item_ids = block["item_id"].to_pylist()
        self._q = rule.q
        self._table = _build_normalization_table()
        self._step = rule.edit_budget(rule.passage_chars) + 1
        self._reach = rule.passage_chars + 2 * self._step
        self._most_grams = rule.passage_chars - rule.q + 1
        texts = block["text"].to_pylist()
        starts = block["starts"].combine_chunks()
        self._chars = _code_points("".join(texts))
        self._sections = element_row_indices(starts.value_lengths().to_numpy()).astype(
            np.int32
        )
        offsets = lengths_to_offsets(np.array(list(map(len, texts))))
        self._starts = offsets[self._sections] + starts.flatten().to_numpy()
        self._lengths = block["lengths"].combine_chunks().flatten().to_numpy()
        budgets = np.array(
            list(map(rule.edit_budget, range(rule.passage_chars + 1))), np.int32
        )
        self._budgets = budgets[self._lengths]
        self._needed = self._lengths + 1 - rule.q * (self._budgets + 1)

        hashes = _qgram_hashes(self._chars, rule.q)
        # For each q-gram, the lowest required hit count among the passages that contain it.
        self._least_needed = np.full(len(hashes), self._most_grams + 1, np.int32)
        for pos in range(self._most_grams):
            in_bounds = pos <= self._lengths - rule.q
            np.minimum.at(
                self._least_needed,
                self._starts[in_bounds] + pos,
                self._needed[in_bounds],
            )
        valid_positions = np.flatnonzero(self._least_needed <= self._most_grams)
        self._postings = valid_positions[np.argsort(hashes[valid_positions])].astype(
            np.int32
        )
        self._hashes = hashes[self._postings]
        # A sparse presence table lets nearly all text positions skip the binary search.
        bits = min(len(valid_positions).bit_length() + 6, 25)
        self._shift = np.uint32(32 - bits)
        self._present = np.zeros(2**bits, bool)
        self._present[self._hashes >> self._shift] = True

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return the ``(start, end, item_id, edits)`` matches for each text."""
        normalized = _NormalizedTexts(texts, self._table, gap=self._reach)
        alignments = [
            _merge_overlapping_alignments(
                self._align(normalized.chars, passages, bands)
            )
            for hits in self._hits(normalized.chars)
            for passages, bands in self._promising_bands(hits)
        ]
        merged = (
            _merge_overlapping_alignments(np.concatenate(alignments)).tolist()
            if alignments
            else []
        )
        locations = normalized.locate([(start, end) for _, start, end, _ in merged])
        matches: list[list[tuple]] = [[] for _ in texts]
        for (section, _, _, edits), (text_idx, start, end) in zip(merged, locations):
            matches[text_idx].append((start, end, self._item_ids[section], edits))
        return matches

    def _hits(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted batches of q-gram hits, each as ``band * block length + block position``."""
        hashes = _qgram_hashes(chars, self._q)
        positions = np.flatnonzero(self._present.take(hashes >> self._shift))
        posting_starts = np.searchsorted(self._hashes, hashes[positions])
        counts = (
            np.searchsorted(self._hashes, hashes[positions], "right") - posting_starts
        )
        for chunk in slice_by_weight(counts, _HITS_AT_ONCE):
            # Overlap with the next chunk so all of a passage's hits land in at least one batch.
            chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + self._reach),
            )
            postings = self._postings[
                concat_ranges(posting_starts[chunk], counts[chunk])
            ]
            bands = (
                np.repeat(positions[chunk], counts[chunk]) - postings
            ) // self._step
            hits = bands * len(self._chars) + postings
            hits = np.sort(np.concatenate([hits, hits - len(self._chars)]))
            yield hits[find_run_starts(hits)]

    def _promising_bands(
        self, hits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate passages and bands that meet the q-gram lemma bound.

        Each passage is checked at its first hit in a band: it has at least ``n`` hits if it also
        contains the ``n``-th hit counting from that one.
        """
        bands, positions = np.divmod(hits, len(self._chars))
        padded = np.append(hits, hits[-1:] + self._most_grams)

        def distance_to_nth(first_hits: np.ndarray, n: np.ndarray) -> np.ndarray:
            return padded.take(first_hits + n - 1, mode="clip") - hits[first_hits]

        min_spans = distance_to_nth(np.arange(len(hits)), self._least_needed[positions])
        dense_hits = np.flatnonzero(min_spans < self._most_grams)
        hit_gaps = np.diff(hits, prepend=hits[:1] - self._most_grams)[dense_hits]
        lower_bounds = positions[dense_hits] - np.minimum(hit_gaps, self._most_grams)
        first_passages = np.searchsorted(self._starts, lower_bounds, "right")
        counts = (
            np.searchsorted(self._starts, positions[dense_hits], "right")
            - first_passages
        )
        for chunk in slice_by_weight(counts, _HITS_AT_ONCE):
            first_hits, passages = np.repeat(
                dense_hits[chunk], counts[chunk]
            ), concat_ranges(first_passages[chunk], counts[chunk])
            max_spans = (
                self._starts[passages]
                + self._lengths[passages]
                - self._q
                - positions[first_hits]
            )
            candidates = np.flatnonzero(
                distance_to_nth(first_hits, self._needed[passages]) <= max_spans
            )
            for offset in range(0, len(candidates), _BANDS_AT_ONCE):
                batch = candidates[offset : offset + _BANDS_AT_ONCE]
                yield passages[batch], bands[first_hits[batch]]

    def _align(
        self, chars: np.ndarray, passages: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Return ``(section, start, end, edits)`` for each band's best alignment within budget.

        Computes a banded edit distance. Each cell stores ``edits * width + diagonal``, so taking
        the minimum also propagates the path's starting diagonal. Edit counts never decrease, so
        bands that exceed their budget are pruned early.
        """
        width = 2 * self._step
        shifts = [2**power for power in range((width - 1).bit_length())]
        origins = bands * self._step + self._starts[passages]
        cells = np.repeat(np.arange(width, dtype=np.int32)[:, None], len(bands), axis=1)
        for row_start in range(0, self._lengths[passages].max(), _ROWS_AT_ONCE):
            offsets = row_start + np.arange(_ROWS_AT_ONCE + width - 1)[:, None]
            text_chars = chars.take(origins + offsets, mode="clip")
            lengths = self._lengths[passages]
            passage_chars = self._chars.take(
                self._starts[passages] + offsets[:_ROWS_AT_ONCE], mode="clip"
            )
            for pos, expected in enumerate(passage_chars):
                row = cells + (text_chars[pos : pos + width] != expected) * np.int32(
                    width
                )
                np.minimum(row[:-1], cells[1:] + width, out=row[:-1])
                for shift in shifts:
                    np.minimum(
                        row[shift:], row[:-shift] + shift * width, out=row[shift:]
                    )
                np.copyto(cells, row, where=row_start + pos < lengths)
            in_budget = cells.min(axis=0) // width <= self._budgets[passages]
            passages = passages[in_budget]
            origins = origins[in_budget]
            cells = cells.compress(in_budget, axis=1)
        edits, start_diagonals = np.divmod(cells.min(axis=0), width)
        ends = origins + cells.argmin(axis=0) + self._lengths[passages]
        return np.column_stack(
            [self._sections[passages], origins + start_diagonals, ends, edits]
        )


def _merge_overlapping_alignments(alignments: np.ndarray) -> np.ndarray:
    """Merge each section's overlapping alignments into ``(section, start, end, min edits)``."""
    sections, starts, ends, edits = alignments[np.lexsort(alignments.T[1::-1])].T
    section_offsets = sections * (ends.max(initial=0) + 1)
    prev_max_ends = np.maximum.accumulate(np.append(-1, section_offsets + ends))[:-1]
    group_starts = np.flatnonzero(section_offsets + starts >= prev_max_ends)
    ends = np.maximum.reduceat(ends, group_starts)
    edits = np.minimum.reduceat(edits, group_starts)
    return np.column_stack([sections[group_starts], starts[group_starts], ends, edits])
