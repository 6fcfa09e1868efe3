"""Tests for near-duplicate detection against an all-pairs comparison of synthetic texts."""

from __future__ import annotations

import random
from itertools import combinations
from math import comb

import pytest

from sheetmart.llm import near_duplicates
from sheetmart.llm.chosen_path import ForestConfig
from sheetmart.llm.near_duplicates import (
    SearchConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from sheetmart.llm.queries import near_duplicate_components
from sheetmart.llm.shingles import SIGNATURE_LENGTH
from tests.comparing import assert_same_rows, stored_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lower,
    prose,
    perturb_text,
    table,
    with_conflicting_columns,
    split_words,
)


def shingles(text: str | None) -> set[str]:
    words = split_words(lower(text))
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_expected_components(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    for (m, left), (n, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and n not in components[m]
            and 4 * overlap >= 3 * (len(left) + len(right) - overlap)
        ):
            for member in (merged := components[m] | components[n]):
                components[member] = merged
    min_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in components
    ]
    return [
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def test_sample_components_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in stored_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        near_duplicate_components(spark, sample_dir), compute_expected_components(rows)
    )


def test_handles_transitive_chains_threshold_pairs_and_edge_cases(spark):
    rng = random.Random(13)
    chain_words = prose(rng, 300).split()
    long_text = prose(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        perturb_text(rng, long_text, 900),
        long_text[:9999],
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)]
    for n_words in [34, 33] * 100:
        words = prose(rng, 44).split()
        texts += [" ".join(words), " ".join(words[:n_words])]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, start=-9),
        (None, "one"),
        (None, "no id"),
        (5, "shared id"),
    ]
    rows += [(2**62, "a repeated row")] * 3
    docs = with_conflicting_columns(
        table(spark, "documents", rows), "identity kept component_id row group"
    )
    assert_same_rows(find_near_duplicates(docs), compute_expected_components(rows))


def test_splits_skewed_group_into_bounded_cells_without_losing_edges(
    spark, monkeypatch
):
    rng, max_cell_sizes = random.Random(14), []
    original = prose(rng, 120)
    passage = prose(rng, 40)
    texts = [perturb_text(rng, original, rng.randrange(7)) for _ in range(240)]
    # Copies of copies match a text in another block, and often not the group's centre.
    texts += [perturb_text(rng, text, 2) for text in texts[:90]]
    texts += [f"{passage} {prose(rng, rng.randrange(5, 40))}" for _ in range(150)]
    texts += [prose(rng, 30) for _ in range(200)]
    original_link_cells = near_duplicates._link_cells

    def link_cells_spy(shingle_sets, cell, *args):
        max_cell_sizes.append(
            shingle_sets.groupBy(cell).count().agg({"count": "max"}).first()[0]
        )
        return original_link_cells(shingle_sets, cell, *args)

    monkeypatch.setattr(near_duplicates, "_link_cells", link_cells_spy)
    rows = list(enumerate(texts))
    config = SearchConfig(
        forest=ForestConfig(leaf_size=12, max_depth=6), block_bytes=25_000
    )
    result = find_near_duplicates(table(spark, "documents", rows), config)
    assert_same_rows(result, compute_expected_components(rows))
    assert len(max_cell_sizes) == 2 and max(max_cell_sizes) < 90


def test_texts_sharing_only_a_template_skip_cross_block_comparison(spark, monkeypatch):
    rng, row_counts = random.Random(16), []
    template = prose(rng, 100)
    texts = [f"{template} {prose(rng, 25)}" for _ in range(300)]
    texts += [f"{text} {prose(rng, 2)}" for text in texts[:12]]
    original_link_cells = near_duplicates._link_cells

    def link_cells_spy(shingle_sets, *args):
        row_counts.append(shingle_sets.count())
        return original_link_cells(shingle_sets, *args)

    monkeypatch.setattr(near_duplicates, "_link_cells", link_cells_spy)
    rows = list(enumerate(texts))
    config = SearchConfig(
        forest=ForestConfig(leaf_size=12, max_depth=3), block_bytes=25_000
    )
    result = find_near_duplicates(table(spark, "documents", rows), config)
    assert_same_rows(result, compute_expected_components(rows))
    # Only the 12 injected pairs reach the second pass, and they fill at most two blocks.
    assert row_counts[0] >= len(rows) and 0 < row_counts[1] <= 2 * 24 + 2


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = prose(random.Random(15), 80)
    retained = [
        (1, text, "aa"),
        (5, None, None),
        (5, None, None),
        (None, "x", None),
        (9, "y", None),
    ]
    duplicates = [
        (1, text, "aa"),
        (2, f"{text} more", "bb"),
        (None, text, None),
        (9, text, None),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", duplicates + retained), "identity leads"
    )
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, "clash", "clash") for row in retained]
    )


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, "documents", [])).count() == 0


def test_higher_recall_and_depth_require_more_trees():
    assert (
        ForestConfig(max_depth=3).n_trees
        < ForestConfig().n_trees
        < ForestConfig(recall=0.99999).n_trees
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        ForestConfig(recall=1)


def detection_probability(forest: ForestConfig, n_trees: int) -> float:
    """Return the probability of detecting a pair with Jaccard similarity 0.75.

    Each node samples one signature position, or two with probability 1/3.
    """
    p_detected, n = 0.0, SIGNATURE_LENGTH
    for n_matching in range(forest.min_agreement, n + 1):
        p_collision = 1.0
        for _ in range(forest.max_depth):
            p_branch = n_matching / n * p_collision
            p_collision = 2 / 3 * p_branch + 1 / 3 * (1 - (1 - p_branch) ** 2)
        p_agreement = comb(n, n_matching) * 0.75**n_matching * 0.25 ** (n - n_matching)
        p_detected += p_agreement * (1 - (1 - p_collision) ** n_trees)
    return p_detected


@pytest.mark.parametrize(
    "forest", [ForestConfig(), ForestConfig(max_depth=6), ForestConfig(recall=0.99999)]
)
def test_meets_recall_target_when_trees_share_one_signature(forest):
    recall_one_fewer, recall = (
        detection_probability(forest, forest.n_trees - delta) for delta in (1, 0)
    )
    assert recall_one_fewer < forest.recall <= recall
