"""Near-duplicate detection: a chosen-path join on MinHash tokens, verified on full shingle sets.

1. Compute a signature and a digest of each text's shingle set, and deduplicate identical sets.
2. Build chosen-path trees over the signatures to form candidate groups of possibly similar sets.
3. Shuffle only the candidate texts, and find edges by exact similarity within each group.

A group that is too large for one task is hash-partitioned into blocks, and its centre set is
replicated to every block. Sets connected to the centre form the core and need no further comparison
with each other. Shingle counts within the group then prune sets with too many unique shingles, such
as pages that only share a template. The remaining non-core sets are compared with every block, so
no edge is missed. That last step costs the group size times the number of those non-core sets; all
other steps scale with the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sheetmart.execution import broadcast_if_small, materialize
from sheetmart.llm.arrays import to_binary, splitmix64_mix, element_row_indices
from sheetmart.llm.chosen_path import (
    ForestConfig,
    compute_bit_sketches,
    find_candidate_groups,
)
from sheetmart.llm.shingles import (
    SIGNATURE_LENGTH,
    find_component_roots,
    build_shingle_sets,
    compute_minhash_signatures,
)
from sheetmart.llm.tasks import (
    Columns,
    map_partitions,
    map_text_slices,
    settle,
    iter_sorted_groups,
    text_or_empty,
)
from sheetmart.operators.components import connected_components

# Per-set overhead added to the text size, which also bounds the number of sets in a block.
_BYTES_PER_SET = 512
_LINKS_PER_BATCH = 2**16


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: words per shingle, the chosen-path forest and bytes of text per block."""

    shingle_words: int = 5
    forest: ForestConfig = ForestConfig()
    block_bytes: int = 4 * 2**20

    @property
    def threshold(self) -> Fraction:
        """The forest's threshold as a fraction, so similarity checks use integer arithmetic."""
        return Fraction(self.forest.threshold).limit_denominator(10**6)


def find_near_duplicates(
    docs: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    A document's set holds the distinct word shingles of its full, ASCII-lowercased ``text``; a text
    shorter than the shingle size forms one shingle. Two documents share an edge if the Jaccard
    similarity of their sets is at least the forest's threshold. ``component_id`` is the lowest
    ``doc_id`` in the connected component, and ``kept`` is true if that is the document's own id.
    Shingles are compared by their 64-bit hashes.

    A null text or one without words has an empty set and no edges. Each input row produces one
    output row: identical rows are duplicates of each other, and rows that share an id are
    distinguished by their text. Null ids sort last, so ``component_id`` is null only if all ids in
    the component are null. Other columns are ignored, and empty input returns no rows.
    """
    rows = _with_representatives(docs, search)
    component_id = col("leader.doc_id")
    is_kept = col("doc_id").eqNullSafe(component_id).alias("kept")
    return rows.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Keep exactly one row per component, the one with the lowest id, with all its columns.

    Identical rows are deduplicated. Rows without words have no edges, so all of them are kept.
    """
    rows = _with_representatives(docs, search).filter("component_rows > 1")
    is_representative = col("identity").eqNullSafe(col("leader")).alias("leads")
    duplicate_keys = settle(
        rows.groupBy("identity", is_representative)
        .count()
        .filter("count > 1 OR NOT leads")
    )

    def join_on_row_key(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select("identity"))
        return docs.join(keys, _row_key(docs) == keys["identity"], how)

    repeated_representatives = join_on_row_key(duplicate_keys.filter("leads"), "semi")
    return join_on_row_key(duplicate_keys, "anti").union(
        repeated_representatives.dropDuplicates(["doc_id", "text"])
    )


def _row_key(docs: DataFrame) -> Column:
    """Build the key for joining back to the input rows. It sorts by id, nulls last."""
    return struct(
        docs["doc_id"].isNull().alias("nameless"),
        docs["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def _with_representatives(docs: DataFrame, search: SearchConfig) -> DataFrame:
    """Map each row's key (``identity``) to that of its component's representative (``leader``).

    The result also includes the document id, shingle count and component size.
    """
    texts = docs.select(_row_key(docs).alias("identity"), text_or_empty().alias("text"))
    profiles = settle(
        _compute_profiles(texts, search).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    by_digest = profiles.filter("n_shingles > 0").groupBy("digest")
    duplicates = settle(
        by_digest.agg(F.min("row").alias("first"), _row_count()).filter("rows > 1")
    )
    rows = profiles.join(broadcast_if_small(duplicates), "digest", "left")
    rows = rows.withColumn("set_id", coalesce("first", "row"))

    sets = rows.filter("set_id = row AND n_shingles > 0")
    sets = settle(
        sets.select("set_id", "identity", "n_shingles", "signature", "sketch")
    )
    candidate_groups = find_candidate_groups(sets, search.forest)
    members = candidate_groups.join(
        sets.select("set_id", "identity", "n_shingles"), "set_id"
    )
    candidates = texts.join(broadcast_if_small(settle(members)), "identity").drop(
        "identity"
    )
    roots = _verify_candidates(settle(candidates.dropDuplicates(["set_id"])), search)

    component = coalesce("root", "set_id").alias("component")
    rows = rows.join(broadcast_if_small(roots), "set_id", "left")
    rows = settle(rows.select("identity", "n_shingles", component))
    representatives = rows.groupBy("component").agg(
        F.min("identity").alias("leader"), _row_count()
    )
    representatives = broadcast_if_small(settle(representatives.filter("rows > 1")))
    return rows.join(representatives, "component", "left").select(
        "identity",
        "identity.doc_id",
        "n_shingles",
        coalesce("leader", "identity").alias("leader"),
        coalesce("rows", lit(1)).alias("component_rows"),
    )


def _row_count() -> Column:
    return count("*").alias("rows")


def _compute_profiles(texts: DataFrame, search: SearchConfig) -> DataFrame:
    def profile_batch(batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(batch["text"], search.shingle_words)
        signatures = compute_minhash_signatures(sets)
        return {
            "identity": batch["identity"],
            "n_shingles": sets.sizes,
            "digest": list(
                map(xxhash.xxh3_128_digest, np.split(sets.hashes, sets.offsets[1:-1]))
            ),
            "signature": to_binary(
                signatures.ravel(), np.arange(len(batch) + 1) * SIGNATURE_LENGTH
            ),
            "sketch": compute_bit_sketches(signatures),
        }

    key_type = texts.schema["identity"].dataType.simpleString()
    profile_schema = "n_shingles bigint, digest binary, signature binary, sketch bigint"
    return map_text_slices(
        texts, profile_batch, f"identity {key_type}, {profile_schema}"
    )


def _verify_candidates(candidates: DataFrame, search: SearchConfig) -> DataFrame:
    """Return ``set_id`` and its component's ``root`` for every non-root set with a verified edge."""
    set_bytes = least(octet_length("text") + _BYTES_PER_SET, lit(search.block_bytes))

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, set_bytes)) / search.block_bytes)

    def assign_block(n_blocks_col: str) -> Column:
        return pmod(xxhash64("set_id"), coalesce(n_blocks_col, lit(1)))

    centre = max_by("set_id", struct("company", "set_id")).alias("centre")
    groups = candidates.groupBy("group").agg(
        count_blocks(lit(True)).alias("blocks"), centre
    )
    large_groups = settle(groups.filter("blocks > 1"))
    candidates = candidates.join(broadcast_if_small(large_groups), "group", "left")

    is_centre = col("set_id").eqNullSafe(col("centre"))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    target_blocks = when(is_centre, all_blocks).otherwise(array(assign_block("blocks")))
    block_members = candidates.withColumn("block", explode(target_blocks))
    edges = settle(
        _link_cells(block_members, xxhash64("group", "block"), is_centre, search)
    )
    if large_groups.isEmpty():
        return edges

    in_core = coalesce("root", "set_id") == col("centre")
    members = candidates.filter("blocks > 1").join(
        broadcast_if_small(edges), "set_id", "left"
    )
    unresolved_groups = settle(members.filter(~in_core).select("group").distinct())
    if unresolved_groups.isEmpty():
        return edges

    members = members.join(broadcast_if_small(unresolved_groups), "group", "semi")
    members = members.join(
        broadcast_if_small(_filter_linkable_sets(members, search)), "set_id", "semi"
    )
    block_counts = count_blocks(~in_core).alias("stray_blocks"), count_blocks(
        in_core
    ).alias("core_blocks")
    remaining_groups = settle(
        members.groupBy("group").agg(*block_counts).filter("stray_blocks > 0")
    )
    non_core_blocks = col("stray_blocks")
    core_blocks = zeroifnull("core_blocks")
    own_block = when(in_core, non_core_blocks + assign_block("core_blocks")).otherwise(
        assign_block("stray_blocks")
    )
    other_blocks = sequence(
        lit(0),
        when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks) - 1,
    )
    block_pairs = members.join(broadcast_if_small(remaining_groups), "group")
    block_pairs = block_pairs.withColumn("own", own_block).withColumn(
        "other", explode(other_blocks)
    )
    cell = xxhash64("group", least("own", "other"), greatest("own", "other"))
    edges = edges.union(materialize(_link_cells(block_pairs, cell, in_core, search)))
    return connected_components(edges.toDF("source", "target"), settle).toDF(
        "set_id", "root"
    )


def _filter_linkable_sets(sets: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the ``set_id`` of each set that overlaps its group enough to possibly have an edge.

    A shingle unique to one set counts towards all of that set's unions and none of its
    intersections. This gives an upper bound on its Jaccard similarity without generating pairs.
    """

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        shingles = build_shingle_sets(batch["text"], search.shingle_words)
        rows = element_row_indices(shingles.sizes)
        shingle_keys = (
            splitmix64_mix(batch["group"].to_numpy())[rows] ^ shingles.hashes
        ).view(np.int64)
        keys, first_indices, counts = np.unique(
            shingle_keys, return_index=True, return_counts=True
        )
        return {
            "shingle": keys,
            "holders": counts,
            "set_id": batch["set_id"].take(rows[first_indices]),
        }

    texts = sets.select("group", "set_id", "text")
    unique_counts = (
        map_text_slices(
            texts, count_shingles, "shingle bigint, holders bigint, set_id bigint"
        )
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("set_id").alias("set_id"))
        .filter("holders = 1")
        .groupBy("set_id")
        .agg(count("*").alias("n_own"))
    )
    set_sizes = sets.select("group", "set_id", "n_shingles").join(
        unique_counts, "set_id", "left"
    )
    set_sizes = settle(set_sizes.fillna(0, "n_own"))
    size = col("n_shingles")
    n_unique = col("n_own")
    minima = set_sizes.groupBy("group").agg(
        F.min(size).alias("min_size"), F.min(n_unique).alias("min_own")
    )
    min_union = greatest(size + col("min_own"), n_unique + col("min_size"))
    numerator, denominator = search.threshold.as_integer_ratio()
    with_minima = set_sizes.join(broadcast_if_small(settle(minima)), "group")
    return settle(
        with_minima.filter(
            denominator * (size - n_unique) >= numerator * min_union
        ).select("set_id")
    )


def _link_cells(
    sets: DataFrame, cell: Column, at_centre: Column, search: SearchConfig
) -> DataFrame:
    """Return (``set_id``, ``root``) edges by exact similarity in each cell (one or two blocks)."""
    threshold = search.threshold

    def find_cell_edges(members: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        ids = members["set_id"].to_numpy()
        known_roots = members["known_root"]
        has_root = np.asarray(known_roots.is_valid())
        shingles = build_shingle_sets(members["text"], search.shingle_words)
        roots = pc.coalesce(known_roots, ids).to_numpy()[
            find_component_roots(shingles, has_root, threshold)
        ]
        is_new_edge = ~has_root & (roots != ids)
        return zip(ids[is_new_edge].tolist(), roots[is_new_edge].tolist())

    def find_partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cells = (
            pa.concat_batches(list(group))
            for _, group in iter_sorted_groups(batches, "cell")
        )
        edges = (edge for members in cells for edge in find_cell_edges(members))
        while chunk := list(islice(edges, _LINKS_PER_BATCH)):
            yield dict(zip(("set_id", "root"), zip(*chunk)))

    known_root = when(at_centre, col("centre")).alias("known_root")
    cells = sets.select(cell.alias("cell"), "set_id", known_root, "text")
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    return map_partitions(
        sorted_cells, find_partition_edges, "set_id bigint, root bigint"
    )
