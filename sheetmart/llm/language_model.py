"""An n-gram language model over a whole corpus, stored as sharded Elias-Fano tries.

Unigram probabilities use additive smoothing, ``(c + 0.1) / (N + 0.1 * (V + 1))``, with one slot
for all out-of-vocabulary words. Higher orders are interpolated with absolute discounting. With
discounts below 1 (the default), every training n-gram keeps some probability mass and is stored.

Token windows are shuffled to the shard that owns their prefix n-grams. During training, each shard
counts its n-grams directly into a trie, so n-grams are never materialised as DataFrame rows. During
scoring, each window takes one trie traversal, and the resulting counts are shuffled back to its
document. Each n-gram then gets a quantised log10 weight: its gain over the back-off estimate, plus
its own back-off weight as a context. These weights sum to the document's log probability. No task
loads more of the model than one shard and the common words.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64

from sheetmart.execution import estimate_input_bytes, scratch_scope, union_all
from sheetmart.llm.arrays import (
    splitmix64_mix,
    encode_varints,
    varint_row_offsets,
    row_sums,
    find_run_starts,
    stable_argsort,
    unpack_numbers,
)
from sheetmart.llm.ngram_trie import N_STATS, NgramTrie, read_arrays, write_arrays
from sheetmart.llm.tasks import (
    Columns,
    coalesce_batches,
    map_partitions,
    map_text_slices,
    settle,
    shuffle_partitions,
    iter_sorted_groups,
    text_or_empty,
    text_slices,
)
from sheetmart.llm.word_codes import (
    BEGIN,
    END,
    FIRST_RARE_CODE,
    MAX_COMMON_WORDS,
    RARE_RANK,
    Codebook,
    TokenStream,
    codes_to_ranks,
    unpack_windows,
)
from sheetmart.llm.words import split_words
from sheetmart.sources.filesystem import FileSystem

_PSEUDO_COUNT = 0.1
_TOKENS_PER_BUCKET = 2**19
_PACKET_BYTES_AT_ONCE = 16 * 2**20
_WORDS_PER_BLOCK = 2**14
_MIN_PASS_BYTES, _MAX_PASSES = 32 * 2**20, 3
_PACKET_METADATA_SCHEMA = (
    "slice bigint, shard bigint, doc_ids array<bigint>, steps binary"
)


@dataclass(frozen=True)
class NgramModel:
    """A trained model: one trie per shard, plus global statistics for the common words."""

    folder: str
    discounts: Sequence[float]
    n_shards: int
    train_tokens: int
    distinct_tokens: int
    log_step: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        fs = FileSystem(spark, folder)
        metadata = json.loads(fs.read_text(f"{folder}/model.json"))
        if "discounts" not in metadata:
            raise ValueError(
                f"{folder} holds a model in an earlier layout; train it again"
            )
        discounts = tuple(metadata["discounts"])
        return cls(**metadata | {"folder": fs.absolute(folder), "discounts": discounts})

    @property
    def order(self) -> int:
        return len(self.discounts) + 1

    @property
    def common_words_location(self) -> str:
        return f"{self.folder}/common-words.arrow"

    def trie_location(self, shard: int) -> str:
        return f"{self.folder}/trie-{shard:06}.arrow"


def train_model(
    docs: DataFrame,
    folder: str,
    discounts: Sequence[float] = (0.75, 0.75),
    log_step: float = 1 / 256,
    shard_ngrams: int = 2**19,
    common_words: int = MAX_COMMON_WORDS,
) -> NgramModel:
    """Count all n-grams in each full ``text`` and write the model to a new shared ``folder``.

    Tokens are the ASCII-lowercased words plus one end token per document. ``discounts`` apply to
    bigrams, trigrams and so on, and their number sets the model order. A discount of 1 or more
    prunes n-grams whose count does not exceed it. Weights are rounded down to multiples of
    ``log_step``, so quantisation never overestimates a document's probability. ``shard_ngrams``
    and ``common_words`` affect only the storage layout, not the scores.

    A null or empty text contributes only its end token, and duplicate rows are each counted. With
    empty input, all tokens are out of vocabulary and have probability 1. Other columns are ignored.
    """
    if not discounts or discounts[0] <= 0 or sorted(discounts) != list(discounts):
        raise ValueError(
            "discounts have to be positive and must not fall with the order"
        )
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    folder = fs.make_empty_folder(folder)
    texts = docs.select(text_or_empty().alias("text"))
    with scratch_scope(spark):
        word_counts = settle(_count_words(texts))
        totals = (
            word_counts.filter(col("hash") != BEGIN)
            .agg(F.sum("count"), count("*"))
            .first()
        )
        n_tokens, n_distinct = totals[0] or 0, totals[1]
        codebook = _build_codebook(word_counts, min(common_words, MAX_COMMON_WORDS))
        write_arrays(_codebook_location(folder), [codebook.hashes, codebook.codes])

        n_shards = max(ceil(n_tokens / min(shard_ngrams, _TOKENS_PER_BUCKET)), 1)
        discounts = tuple(map(float, discounts))
        model = NgramModel(folder, discounts, n_shards, n_tokens, n_distinct, log_step)
        partial_stats = _write_tries(
            _count_windows(texts, model), model, len(codebook.codes)
        )
        write_arrays(
            model.common_words_location, [_sum_common_word_stats(partial_stats)]
        )
    fs.create_text(f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return the log10 probability and token counts for each ``doc_id`` and its full ``text``.

    ``n_tokens`` counts the words and the end token, and ``n_known`` those seen in training.
    ``score`` uses the n-gram model, and ``base_score`` only its unquantised unigram probabilities.

    A null or empty text is scored as a single end token. Each input row produces one output row,
    including duplicate rows and rows with null or duplicate ids. Other columns are ignored, and
    empty input returns no rows.

    Large inputs are split by hash and scored in several passes, so only one pass's windows are on
    disk at a time. ``docs`` must be deterministic, returning the same rows on every read.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    n_passes = min(estimate_input_bytes(texts) // _MIN_PASS_BYTES + 1, _MAX_PASSES)
    pass_id = pmod(xxhash64("doc_id", "text"), lit(n_passes))
    *earlier, last = (
        _score(texts.filter(pass_id == i), model) for i in range(n_passes)
    )
    return union_all([*map(settle, earlier), last])


def _score(docs: DataFrame, model: NgramModel) -> DataFrame:
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    # Sort deterministically so that a retried task produces the same slices.
    texts = texts.sortWithinPartitions(xxhash64("doc_id", "text"))
    packets = (
        _route_windows(texts, model)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
    )
    results = (
        _look_up_windows(packets, model)
        .repartition("slice")
        .sortWithinPartitions("slice", "shard")
    )
    return _aggregate_document_scores(results, model)


def _word_probability(counts: np.ndarray, model: NgramModel) -> np.ndarray:
    total = model.train_tokens + _PSEUDO_COUNT * (model.distinct_tokens + 1)
    return (counts + _PSEUDO_COUNT) / total


def _assign_shards(codes: np.ndarray, model: NgramModel) -> np.ndarray:
    """Hash-partition n-grams by their first word, or by their first two if the first is common."""
    next_codes = np.where(codes < FIRST_RARE_CODE, np.roll(codes, -1), 0)
    return (
        (_hashes([codes, next_codes]) >> 32) * np.uint64(model.n_shards) >> 32
    ).view(np.int64)


def _hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each window, given one column of word codes per window position."""
    hashes = splitmix64_mix(columns[0] + 1)
    for codes in columns[1:]:
        hashes = splitmix64_mix(hashes ^ codes.view(np.uint64))
    return hashes


def _codebook_location(folder: str) -> str:
    return f"{folder}/codebook.arrow"


def _open_codebook(folder: str) -> Codebook:
    return Codebook(*read_arrays(_codebook_location(folder)))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], lower=True)
        hashes = np.append(words.vocabulary_hashes(), [BEGIN, END])
        counts = np.bincount(words.codes, minlength=len(hashes))
        counts[-2:] = len(batch)
        return {"hash": hashes[counts > 0], "count": counts[counts > 0]}

    partial_counts = map_text_slices(texts, count_batch, "hash bigint, count bigint")
    return partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))


def _build_codebook(word_counts: DataFrame, n_common: int) -> Codebook:
    """Assign short codes to at most ``n_common`` of the most frequent words."""
    word_counts = word_counts.filter(~col("hash").isin(BEGIN, END))
    # N tokens have fewer than sqrt(2 N) distinct counts, so this unpartitioned window stays small.
    cumulative_words = F.sum("words").over(Window.orderBy(desc("count")))
    histogram = word_counts.groupBy("count").agg(count("*").alias("words"))
    top_counts = histogram.withColumn("rank", cumulative_words).filter(
        col("rank") <= n_common
    )
    (min_count,) = top_counts.agg(F.min("count")).first()
    common_words = word_counts.filter(col("count") >= lit(min_count)).toArrow()
    ranked = common_words.sort_by([("count", "descending"), ("hash", "ascending")])
    return Codebook.of(ranked["hash"].to_numpy())


def _count_windows(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Return one packet of distinct windows and their counts per text slice and shard.

    Counts are pre-aggregated within each slice, so repeated phrases cannot skew the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codebook = _open_codebook(model.folder)
        for chunk in (
            batch["text"][span]
            for batch in batches
            for span in text_slices(batch["text"])
        ):
            stream = TokenStream(chunk, codebook)
            hashes = _hashes(
                [np.roll(stream.codes, -shift) for shift in range(model.order)]
            )
            starts, counts = _sum_counts_by_hash(hashes, np.ones(len(hashes), np.int32))
            shards = _assign_shards(stream.codes, model)[starts]
            order = stable_argsort(shards)
            offsets = np.append(find_run_starts(shards[order]), len(order))
            yield {
                "shard": shards[order[offsets[:-1]]],
                "windows": stream.packets(starts[order], model.order, offsets),
                "counts": encode_varints(counts[order], offsets),
            }

    return map_partitions(
        texts, count_partition, "shard bigint, windows binary, counts binary"
    )


def _merge_window_counts(
    packets: Iterable[pa.RecordBatch], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct windows and their total counts.

    A frequent window arrives once per slice of the corpus, so only running sums are kept in memory.
    """
    windows = np.empty((0, width), np.int64)
    counts = np.empty(0, np.int64)
    for batch in filter(len, (batch.drop_null() for batch in packets)):
        windows = np.concatenate([windows, unpack_windows(batch["windows"], width)])
        counts = np.append(counts, unpack_numbers(batch["counts"]))
        unique_indices, counts = _sum_counts_by_hash(_hashes(windows.T), counts)
        windows = windows.take(unique_indices, axis=0)
    return windows, counts


def _sum_counts_by_hash(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and total count of each distinct hash, in hash order."""
    order = stable_argsort(hashes)
    run_starts = find_run_starts(hashes[order])
    return order[run_starts], np.add.reduceat(counts[order], run_starts, dtype=np.int64)


def _write_tries(packets: DataFrame, model: NgramModel, n_common: int) -> DataFrame:
    """Write each shard's trie and return each task's partial statistics for the common words."""
    spark = packets.sparkSession
    # Add a placeholder row per shard so that empty shards also get a file.
    rows = union_all(
        [packets, spark.range(model.n_shards, numPartitions=1).toDF("shard")]
    )
    n_tasks = min(model.n_shards, shuffle_partitions(spark))
    rows = rows.repartitionById(n_tasks, col("shard").cast("int")).sortWithinPartitions(
        "shard"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_stats = np.zeros((n_common, N_STATS), np.int64)
        for shard, group in iter_sorted_groups(batches, "shard"):
            merged = _merge_window_counts(
                coalesce_batches(group, _PACKET_BYTES_AT_ONCE), model.order
            )
            trie = NgramTrie.of(*merged, thresholds=[0, *model.discounts])
            trie.save(model.trie_location(shard))
            ranks, stats = trie.common_words()
            partial_stats[ranks] += stats
        block_starts = np.arange(0, n_common, _WORDS_PER_BLOCK)
        offsets = np.append(block_starts, n_common) * N_STATS
        yield {
            "block": block_starts,
            "figures": encode_varints(partial_stats.ravel(), offsets),
        }

    return map_partitions(rows, write_partition, "block bigint, figures binary")


def _sum_common_word_stats(partial_stats: DataFrame) -> np.ndarray:
    """Sum common-word statistics into a flat array by rank, with trailing zeros for rare words."""

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, group in iter_sorted_groups(batches, "block"):
            rows = (
                batch["figures"][i : i + 1]
                for batch in group
                for i in range(len(batch))
            )
            yield {"block": [block], "figures": [sum(map(unpack_numbers, rows))]}

    sorted_stats = partial_stats.repartition("block").sortWithinPartitions("block")
    totals = settle(
        map_partitions(sorted_stats, sum_blocks, "block bigint, figures array<bigint>")
    )
    stats = totals.toArrow().sort_by("block")["figures"].combine_chunks().flatten()
    return np.append(stats.to_numpy(), np.zeros(N_STATS, np.int64))


def _route_windows(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Return one packet of windows per text slice and shard.

    The first packet of each slice also carries its document ids. ``steps`` holds the delta-encoded
    window positions within the slice, modulo the slice length.
    """

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codebook = _open_codebook(model.folder)
        slices = (
            batch[span] for batch in batches for span in text_slices(batch["text"])
        )
        for slice_id, rows in enumerate(slices, TaskContext.get().partitionId() << 32):
            stream = TokenStream(rows["text"], codebook)
            shards = _assign_shards(stream.codes, model)
            starts = stable_argsort(shards)
            offsets = np.append(find_run_starts(shards[starts]), len(starts))
            id_offsets = np.append(0, np.full(len(offsets) - 1, len(rows)))
            yield {
                "slice": np.full(len(offsets) - 1, slice_id),
                "shard": shards[starts[offsets[:-1]]],
                "doc_ids": pa.ListArray.from_arrays(id_offsets, rows["doc_id"]),
                "steps": encode_varints(
                    np.diff(starts, prepend=0) % len(starts), offsets
                ),
                "windows": stream.packets(starts, model.order, offsets),
            }

    return map_partitions(
        texts, route_partition, f"{_PACKET_METADATA_SCHEMA}, windows binary"
    )


def _lookup_result_width(model: NgramModel) -> int:
    """Return the result width: first-word rank, statistics per context and full-window count."""
    return 1 + N_STATS * (model.order - 1) + 1


def _split_by_ngram_order(answers: np.ndarray) -> list[np.ndarray]:
    """Split lookup results into views of the statistics for unigrams, bigrams and so on."""
    return [answers[:, i : i + N_STATS] for i in range(1, answers.shape[1], N_STATS)]


def _look_up_windows(packets: DataFrame, model: NgramModel) -> DataFrame:
    """Look up each window in its trie, omitting the common-word statistics that all tasks have."""
    width = _lookup_result_width(model)

    def look_up_batch(rows: pa.RecordBatch, trie: NgramTrie) -> Columns:
        windows = unpack_windows(rows["windows"], model.order)
        results = np.zeros((len(windows), width), np.int64)
        ranks = codes_to_ranks(windows[:, 0])
        results[:, 0], levels = ranks, _split_by_ngram_order(results)
        for level, (matched_rows, stats) in zip(levels, trie.look_up(windows)):
            level[matched_rows] = stats[:, : level.shape[1]]
        levels[0] *= (ranks == RARE_RANK)[:, None]
        metadata = {name: rows[name] for name in ("slice", "shard", "doc_ids", "steps")}
        offsets = varint_row_offsets(rows["steps"]) * width
        return metadata | {"answers": encode_varints(results.ravel(), offsets)}

    def look_up_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, group in iter_sorted_groups(batches, "shard"):
            trie = NgramTrie.open(model.trie_location(shard))
            for batch in group:
                yield from (
                    look_up_batch(batch[span], trie)
                    for span in text_slices(batch["windows"])
                )

    return map_partitions(
        packets, look_up_partition, f"{_PACKET_METADATA_SCHEMA}, answers binary"
    )


def _aggregate_document_scores(packets: DataFrame, model: NgramModel) -> DataFrame:
    """Restore each slice's lookup results to token order and sum the scores per document."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        common_stats = read_arrays(model.common_words_location)[0].reshape(-1, N_STATS)
        for _, group in iter_sorted_groups(batches, "slice"):
            rows = pa.concat_batches(list(group))
            results = unpack_numbers(rows["answers"]).reshape(
                -1, _lookup_result_width(model)
            )
            positions = np.cumsum(unpack_numbers(rows["steps"])) % len(results)
            results = results.take(stable_argsort(positions), axis=0)
            ranks = results[:, 0]
            levels = _split_by_ngram_order(results)
            levels[0] += common_stats.take(ranks, axis=0, mode="clip")
            counts, is_token = levels[0][:, 0], ranks != BEGIN
            unigram_probs = np.where(is_token, _word_probability(counts, model), 1.0)
            offsets = np.append(np.flatnonzero(~is_token), len(results))
            yield {
                "doc_id": rows["doc_ids"].flatten(),
                "n_tokens": np.diff(offsets) - 1,
                "n_known": row_sums(is_token & (counts > 0), offsets),
                "base_score": np.add.reduceat(np.log10(unigram_probs), offsets[:-1]),
                "score": row_sums(
                    _compute_position_weights(unigram_probs, levels, model), offsets
                )
                * model.log_step,
            }

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    return map_partitions(packets, score_partition, schema)


def _compute_position_weights(
    unigram_probs: np.ndarray, levels: Sequence[np.ndarray], model: NgramModel
) -> np.ndarray:
    """Sum the quantised weights of the n-grams starting at each token position in a slice."""
    weights = np.zeros(len(unigram_probs), np.int64)
    lower_order_probs = np.zeros(len(unigram_probs), np.float32)
    starts = np.arange(len(unigram_probs))
    probs = unigram_probs
    gain = unigram_probs
    for context_stats, ngram_stats, discount in zip(
        levels, levels[1:], model.discounts
    ):
        context_counts, n_children, residual = context_stats[starts].T
        backoff = 1 - (context_counts - residual - discount * n_children) / np.maximum(
            context_counts, 1
        )
        weights[starts] += _quantise_log_ratios(gain * backoff, model)
        lower_order_probs[starts], counts = probs, ngram_stats[starts, 0]

        stored = np.flatnonzero(counts)
        starts = starts[stored]
        # The suffix of a stored n-gram is also stored, and starts at the next position.
        backoff_probs = backoff[stored].astype(np.float32) * lower_order_probs[
            starts + 1
        ].astype(np.float64)
        probs = (counts[stored] - discount) / context_counts[stored] + backoff_probs
        gain = probs / backoff_probs
    weights[starts] += _quantise_log_ratios(gain, model)
    return weights


def _quantise_log_ratios(ratios: np.ndarray, model: NgramModel) -> np.ndarray:
    return np.floor(np.log10(ratios) / model.log_step).astype(np.int64)
