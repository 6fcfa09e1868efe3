"""Tests for quality ledger metrics, rule bitmasks, policies and ablations, on synthetic texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sheetmart.llm import quality
from sheetmart.llm.quality import BASE_POLICY, CURRENT_POLICY, RULES, Policy
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_for_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab#  \n\t", k=rng.randrange(60))) for _ in range(400)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, prose(rng, 450_000, "abc")]),
        *[(None, "a b c")] * 2,
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", rows), "N_WORDS failed_rules kept"
    )
    ledger = quality.apply_policy(quality.build_ledger(docs))
    assert_same_rows(
        ledger.select("doc_id", *list(quality.MEASUREMENTS)[:5]),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows],
    )
    assert ledger.filter("text IS NULL").select("failed_rules", "kept").first() == (
        1,
        False,
    )


def test_each_rule_violation_sets_only_its_own_bit(spark):
    rng = random.Random(3)
    texts = {
        "too_short": prose(rng, 49),
        "repeated_phrases": " ".join([prose(rng, 30)] * 2),
        "repeated_lines": prose(rng, 99) + "\nmenu" * 4,
        "symbols": prose(rng, 60) + " a#######",
        "few_letters": prose(rng, 40) + "".join(f" {n}" for n in range(100, 130)),
        "short_words": " ".join(map(chr, range(0x430, 0x470))),
        "long_words": " ".join(prose(rng, 6).replace(" ", "") for _ in range(50)),
        "garbled": prose(rng, 60).replace("a", "a\ufffd"),
        "bullet_list": "\n".join(f"• {prose(rng, 9)}" for _ in range(9)),
        "teasers": "\n".join(f"{prose(rng, 9)}... " for _ in range(9)),
    }
    rows = [(1 << rule.bit, texts[rule.name]) for rule in RULES] + [(0, prose(rng, 50))]
    ledger = quality.apply_policy(quality.build_ledger(table(spark, "documents", rows)))
    expected = [(bitmask, bitmask, bitmask == 0, "v2") for bitmask, _ in rows]
    assert_same_rows(
        ledger.select("doc_id", "failed_rules", "kept", "policy_version"), expected
    )


def test_ablations_and_policy_changes_need_only_stored_bitmasks(spark):
    rows = [(0b000, 1), (0b001, 2), (0b001, 4), (0b011, 8), (0b100, 16), (0b110, 32)]
    ledger = spark.createDataFrame(rows, "failed_rules bigint, n_words bigint")
    assert_same_rows(
        quality.compute_rule_ablations(ledger, BASE_POLICY, RULES[:3]),
        [
            ("too_short", True, 3, 2, 6),
            ("repeated_phrases", True, 2, 1, 32),
            ("repeated_lines", False, 2, 1, 16),
        ],
    )
    assert_same_rows(
        quality.compare_policies(ledger, BASE_POLICY, CURRENT_POLICY),
        [(True, True, 1, 1), (True, False, 1, 16), (False, False, 4, 46)],
    )
    assert quality.apply_policy(ledger, Policy("open", ())).filter("kept").count() == 6


def test_handles_empty_table_and_rejects_duplicate_rule_bits(spark):
    docs = table(spark, "documents", [])
    assert quality.compute_rule_ablations(quality.build_ledger(docs)).count() == 0
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_ledger(docs, [RULES[0], RULES[0]])
