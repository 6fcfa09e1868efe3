"""Find candidate groups of similar sets using a forest of Chosen Path trees.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
Each node samples ``1 / threshold`` MinHash signature positions on average and partitions its sets
into child nodes by the token at each position. Two sets at the similarity threshold therefore
share one child on average, while less similar sets are quickly separated.

Sets in a small node are compared exhaustively. A large node is split further, unless its sets are
too similar for splitting to separate them, in which case they all become candidates. Nodes emit
spanning edges rather than all pairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from sheetmart.execution import broadcast_if_small, spread, union_all
from sheetmart.llm.arrays import (
    slice_by_weight,
    from_binary,
    splitmix64_mix,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
)
from sheetmart.llm.shingles import SIGNATURE_LENGTH, SIGNATURE_TYPE
from sheetmart.llm.tasks import Columns, map_partitions, settle
from sheetmart.operators.components import connected_components

SKETCH_BITS = 64

_LEVELS_PER_PASS = 3
_NODES_PER_BATCH = 2**17
_TREE_COUNTS = range(2**31)
_DENSE_THRESHOLD_RATIO = 0.75


@dataclass(frozen=True)
class ForestConfig:
    """Parameters for the Chosen Path forest.

    ``recall`` is the probability of finding a worst-case pair: one exactly at ``threshold`` that
    must share a path down to ``max_depth``. Most pairs share a leaf at depth 3, and the defaults
    miss fewer than one in ten thousand pairs at the threshold. Nodes with up to ``leaf_size`` sets
    are leaves. In larger nodes at ``max_depth``, all sets become candidates without comparison.
    """

    threshold: float = 0.75
    recall: float = 0.999
    leaf_size: int = 256
    max_depth: int = 12

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall have to lie between 0 and 1")
        if self.max_depth < 1 or self.max_depth % _LEVELS_PER_PASS:
            raise ValueError(
                f"max_depth has to be a positive multiple of {_LEVELS_PER_PASS}"
            )

    @property
    def n_trees(self) -> int:
        """Minimum number of trees needed to reach the target recall.

        Derived from the extinction probability of a pair's shared paths, which form a branching
        process. All trees sample the same signature, so they are only conditionally independent
        given the number of matching positions. Recall is averaged over that number.
        """
        fanout, extra_child_prob = divmod(1 / self.threshold, 1)
        match_rates = (
            np.arange(self.min_agreement, SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        )
        pmf = self._agreement_chances()[self.min_agreement :]
        extinct_prob = np.zeros(len(match_rates))
        for _ in range(self.max_depth):
            miss_prob = 1 - match_rates * (1 - extinct_prob)
            extinct_prob = miss_prob**fanout * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        min_trees = bisect_left(
            _TREE_COUNTS, self.recall, key=lambda n: (1 - extinct_prob**n) @ pmf
        )
        if min_trees not in _TREE_COUNTS:
            raise ValueError(
                "the signatures are too short for this recall at this threshold"
            )
        return min_trees

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature positions for a pair to be a candidate."""
        cdf = accumulate(self._agreement_chances())
        return sum(prob <= (1 - self.recall) / 100 for prob in cdf)

    def _agreement_chances(self) -> list[float]:
        """Return the binomial PMF of the matching position count for a pair at the threshold."""
        n, p = SIGNATURE_LENGTH, self.threshold
        return [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]


def compute_bit_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the lowest bit of each signature's first ``SKETCH_BITS`` values into an int64."""
    return np.packbits(signatures[:, :SKETCH_BITS] & 1, axis=1).view(np.int64).ravel()


def find_candidate_groups(sets: DataFrame, config: ForestConfig) -> DataFrame:
    """Return ``set_id``, ``group`` and ``company`` for each set that may be similar to another.

    ``sets`` is a materialized table of ``set_id``, ``signature`` and ``sketch``. ``company`` is the
    total size of the first-pass nodes a set shares with others, so it peaks at a group's centre.
    """
    signatures = sets.select("set_id", "signature")
    roots = sequence(lit(1).cast("bigint"), lit(config.n_trees))
    frontier = spread(signatures).withColumn("nodes", roots)
    is_leaf = col("size") <= config.leaf_size
    passes, accepted = [], []
    for depth in range(_LEVELS_PER_PASS, config.max_depth + 1, _LEVELS_PER_PASS):
        passes.append(_drop_singleton_nodes(_expand_paths(frontier, config)))
        oversized = passes[-1].filter(~is_leaf)
        if oversized.isEmpty():
            break
        if depth == config.max_depth:
            accepted.append(oversized)
            break
        dense_nodes = broadcast_if_small(_find_dense_nodes(oversized, sets, config))
        accepted.append(oversized.join(dense_nodes, "node", "left_semi"))
        sparse = oversized.join(dense_nodes, "node", "left_anti").groupBy("set_id")
        frontier = sparse.agg(collect_list("node").alias("nodes")).join(
            signatures, "set_id"
        )

    edges = [_compare_leaves(union_all(passes).filter(is_leaf), signatures, config)]
    edges += [
        members.selectExpr("set_id AS source", "first AS target")
        for members in accepted
    ]
    components = connected_components(union_all(edges), settle).toDF("set_id", "group")
    grouped = components.union(components.select("group", "group").distinct())
    return grouped.join(
        passes[0].groupBy("set_id").agg(F.sum("size").alias("company")), "set_id"
    )


def _expand_paths(sets: DataFrame, config: ForestConfig) -> DataFrame:
    """Expand each set's ``nodes`` by ``_LEVELS_PER_PASS`` levels into ``(node, set_id)`` rows."""

    def expand_batch(batch: pa.RecordBatch) -> Columns:
        tokens = from_binary(batch["signature"], SIGNATURE_TYPE)[0].reshape(
            len(batch), -1
        )
        rows = element_row_indices(batch["nodes"].value_lengths().to_numpy())
        nodes = splitmix64_mix(batch["nodes"].flatten().to_numpy())
        for _ in range(_LEVELS_PER_PASS):
            # Derive randomness from the node hash so every task splits a node the same way.
            fanouts = (1 / config.threshold + nodes / 2.0**64).astype(np.int64)
            parents = element_row_indices(fanouts)
            seeds = splitmix64_mix(
                nodes[parents]
                + concat_ranges(np.ones_like(fanouts), fanouts).astype(np.uint64)
            )
            rows = rows[parents]
            nodes = splitmix64_mix(
                seeds ^ tokens[rows, (seeds % SIGNATURE_LENGTH).astype(np.int64)]
            )
        return {"node": nodes.view(np.int64), "set_id": batch["set_id"].take(rows)}

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunks = slice_by_weight(
                batch["nodes"].value_lengths().to_numpy(), _NODES_PER_BATCH
            )
            yield from (expand_batch(batch[chunk]) for chunk in chunks)

    return settle(map_partitions(sets, expand_partition, "node bigint, set_id bigint"))


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """Drop single-member nodes and add each node's ``size`` and lowest set ID (``first``)."""
    nodes = members.groupBy("node").agg(
        count("*").alias("size"), F.min("set_id").alias("first")
    )
    return settle(
        members.join(broadcast_if_small(settle(nodes.filter("size > 1"))), "node")
    )


def _find_dense_nodes(
    members: DataFrame, sets: DataFrame, config: ForestConfig
) -> DataFrame:
    """Return nodes whose estimated mean pairwise similarity is near or above the threshold.

    Two sketches match on a bit with probability ``(1 + similarity) / 2``, so the pairwise mean
    can be computed from the per-bit means without enumerating pairs.
    """

    def squared_bias(bit: int) -> Column:
        return expr(f"pow(2 * avg(getbit(sketch, {bit})) - 1, 2)")

    total = aggregate(
        array(*map(squared_bias, range(SKETCH_BITS))), lit(0.0), lambda acc, x: acc + x
    )
    nodes = sets.join(broadcast_if_small(members), "set_id").groupBy("node")
    is_dense = col("similarity") >= _DENSE_THRESHOLD_RATIO * config.threshold
    return settle(nodes.agg((total / SKETCH_BITS).alias("similarity")).filter(is_dense))


def _compare_leaves(
    members: DataFrame, signatures: DataFrame, config: ForestConfig
) -> DataFrame:
    """Return ``(source, target)`` edges spanning each leaf's sets that meet ``min_agreement``."""
    # Similar sets share many leaves, so deduplicate leaves by membership before comparing.
    leaves = members.groupBy("node").agg(
        sort_array(collect_list("set_id")).alias("ids")
    )
    leaf_signatures = (
        leaves.select("ids")
        .distinct()
        .select(xxhash64("ids").alias("leaf"), "ids")
        .select("leaf", explode("ids").alias("set_id"))
        .join(signatures, "set_id")
        .groupBy("leaf")
        .agg(sort_array(collect_list(struct("set_id", "signature"))).alias("sets"))
    )
    min_agreement = config.min_agreement

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        ids, packed = batch["sets"].flatten().flatten()
        tokens = from_binary(packed, SIGNATURE_TYPE)[0].reshape(len(ids), -1)
        bounds = pairwise(lengths_to_offsets(batch["sets"].value_lengths().to_numpy()))
        roots = [
            start + _first_reachable(tokens[start:end], min_agreement)
            for start, end in bounds
        ]
        return {"source": ids, "target": ids.take(np.concatenate(roots))}

    return map_partitions(
        leaf_signatures,
        lambda batches: map(compare_batch, batches),
        "source bigint, target bigint",
    )


def _first_reachable(tokens: np.ndarray, min_agreement: int) -> np.ndarray:
    adjacency = (tokens[:, None] == tokens).sum(axis=2, dtype=np.uint8) >= min_agreement
    labels = np.arange(len(tokens))
    while (
        (min_labels := np.where(adjacency, labels, len(tokens)).min(axis=1)) < labels
    ).any():
        labels = min_labels[min_labels]
    return labels
