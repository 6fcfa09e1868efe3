"""Tests for the q-gram filter against full alignment, using synthetic items and corrupted copies."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from sheetmart.llm import decontamination
from sheetmart.llm.decontamination import MatchRule, find_contamination
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns


def fewest_edits(passage: str, text: str) -> int:
    """Return the minimum edit distance to any substring of the text, using the full DP table."""
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for prefix_len, char in enumerate(passage, start=1):
        row = np.append(prefix_len, np.minimum(row[:-1] + (chars != char), row[1:] + 1))
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def passages(item: str, rule: MatchRule) -> set[str]:
    """Return all sliding character and word windows within the rule's length limits."""
    words = item.split()
    n_chars = rule.passage_chars
    n_words = rule.passage_words
    windows = {item[i : i + n_chars] for i in range(max(len(item) - n_chars, 0) + 1)}
    windows |= {
        " ".join(words[i : i + n_words]) for i in range(len(words) - n_words + 1)
    }
    return {passage for passage in windows if rule.min_chars <= len(passage) <= n_chars}


def test_finds_exactly_the_passages_within_edit_budget(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    rng = random.Random(10)
    rule = MatchRule(passage_chars=40, min_chars=12, error_rate=0.15, q=4)

    def letters(n: int) -> str:
        return "".join(rng.choices("abcd", k=n))

    def corrupt(text: str) -> str:
        for _ in range(rng.randrange(16)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos] + letters(rng.randrange(2)) + text[pos + rng.randrange(2) :]
            )
        return text

    items = list(enumerate(map(letters, [20, 33, 40, 41, 70])))
    copies = (corrupt(rng.choice(items)[1]) for _ in range(200))
    texts = [
        letters(rng.choice([0, 30])) + copy + letters(rng.choice([0, 9]))
        for copy in copies
    ]
    distances = [
        (
            doc_id,
            item_id,
            min(fewest_edits(passage, text) for passage in passages(item, rule)),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in items
    ]
    budgets = [3, 4, 6, 6, 6]
    expected = [row for row in distances if row[2] <= budgets[row[1]]]

    docs = table(spark, "documents", enumerate(texts))
    benchmark = table(spark, "benchmark", items)
    result = find_contamination(docs, benchmark, rule, block_passages=5)

    matches = result.selectExpr("doc_id", "inline(matches)")
    assert_same_rows(matches.groupBy("doc_id", "item_id").min("edits"), expected)
    assert 80 < len(expected) < 180


def test_finds_partial_quotes_at_any_offset(spark):
    rng = random.Random(13)
    # Without spaces, only character-based passages can match.
    unspaced = prose(rng, 50).replace(" ", "")
    words = prose(rng, 50).split()
    quotes = [
        (" ".join(words[start : start + 13]), 1, 0) for start in range(len(words) - 12)
    ]
    for start in range(len(unspaced) - 99):
        quote = unspaced[start : start + 100]
        # Simulate corruption by substituting eight characters.
        edited = "".join(
            "z" if n in range(9, 89, 10) else char for n, char in enumerate(quote)
        )
        quotes += [(quote, 0, 0), (edited, 0, 8)]
    texts = [
        f"{'x' * (n % 19)} {quote} {'x' * 20}" for n, (quote, *_) in enumerate(quotes)
    ]

    benchmark = table(spark, "benchmark", enumerate([unspaced, " ".join(words)]))
    result = find_contamination(table(spark, "documents", enumerate(texts)), benchmark)

    matches = result.selectExpr("doc_id", "inline(matches)").select(
        "doc_id", "item_id", "edits"
    )
    assert_same_rows(matches, [(n, *match) for n, (_, *match) in enumerate(quotes)])


@pytest.mark.parametrize("section_chars", [25, 2**16])
def test_edited_excerpts_match_brute_force_alignment(spark, monkeypatch, section_chars):
    monkeypatch.setattr(decontamination, "_SECTION_CHARS", section_chars)
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    rng = random.Random(14)
    rule = MatchRule(
        passage_chars=40, passage_words=6, min_chars=12, error_rate=0.15, q=4
    )
    items = [prose(rng, n, "abcd") for n in (5, 7, 14, 18)] + [
        " ".join(["ab cda"] * 12)
    ]

    def make_corrupted_excerpt(item: str) -> str:
        text = item[rng.randrange(max(len(item) - 35, 1)) :][: rng.randint(30, 50)]
        for _ in range(rng.randrange(10)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos] + rng.choice(["", *"abcd"]) + text[pos + rng.randrange(2) :]
            )
        return " ".join([*prose(rng, rng.randrange(3), "abcd").split(), *text.split()])

    texts = [make_corrupted_excerpt(rng.choice(items)) for _ in range(50)]
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        distances = [
            (fewest_edits(span, text), len(span)) for span in passages(item, rule)
        ]
        if in_budget := [
            edits for edits, length in distances if edits <= rule.edit_budget(length)
        ]:
            expected.append((doc_id, item_id, min(in_budget)))

    docs = table(spark, "documents", enumerate(texts))
    result = find_contamination(
        docs, table(spark, "benchmark", enumerate(items)), rule, 6
    )

    matches = result.selectExpr("doc_id", "inline(matches)")
    assert_same_rows(matches.groupBy("doc_id", "item_id").min("edits"), expected)
    assert 15 < len(expected) < 48


def test_match_spans_for_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(11)
    item = prose(rng, 12)
    long_item = prose(rng, 90)
    filler = prose(rng, 400_000)
    reformatted = item.upper().replace(" ", ",\n ")
    items = [
        (5, item),
        (3, item),
        (4, long_item),
        (6, None),
        (7, ""),
        (8, "one two"),
        (None, "?"),
    ]
    injected = [
        (-1, f"😀 İ  {reformatted}!"),
        (-2, f"{filler} {item}"),
        (None, item),
        (None, item),
    ]
    # Two characters short of 13 words still matches; ten characters fewer than that does not.
    injected.append((-4, long_item[:60]))
    assert len(" ".join(long_item.split()[:13])) == 62
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_item[:50], item[:30], item[30:]]),
        *injected,
    ]
    docs = table(spark, "documents", [*rows, (-3, long_item[111:240])])

    result = find_contamination(
        with_conflicting_columns(docs, "matches contaminated passage"),
        table(spark, "benchmark", items),
    ).collect()

    assert len(result) == len(rows) + 1 and {row.passage for row in result} == {"clash"}
    *full, partial = [
        (row.doc_id, *map(tuple, row.matches)) for row in result if row.contaminated
    ]
    assert full == [
        (-1, (5, 5 + len(reformatted), 3, 0)),
        (-2, (len(filler) + 1, len(filler) + 1 + len(item), 3, 0)),
        *[(None, (0, len(item), 3, 0))] * 2,
        (-4, (0, 60, 4, 2)),
    ]
    assert partial == (-3, (0, 129, 4, 0))


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, prose(random.Random(12), 30))]
    for docs, items, expected in ((rows, [], [(False,)]), ([], rows, [])):
        tables = table(spark, "documents", docs), table(spark, "benchmark", items)
        result = find_contamination(*tables)
        assert_same_rows(result.select("contaminated"), expected)
