"""Build a quality ledger: measure each text once and record its failed rules in a bitmask.

A stored ledger can be queried without rereading the texts. A policy is a versioned mask of rules,
and each rule's impact is computed by aggregating over the distinct bitmasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from sheetmart.llm.arrays import element_row_indices
from sheetmart.llm.tasks import Columns, with_text_columns
from sheetmart.llm.words import Words, split_words

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines that hold a word and equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text holds more than once",
    "n_lines": "lines that hold a word",
    "n_letter_words": "words that hold a letter",
    "n_garbled_words": "words that hold a control character or U+FFFD",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}


@dataclass(frozen=True)
class Rule:
    """A quality rule whose ``fails_if`` is a SQL predicate over the measurements.

    Never reuse a bit: stored ledgers depend on its original meaning.
    """

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(3, "symbols", "100 * n_symbols > 10 * n_words"),
    Rule(4, "few_letters", "100 * n_letter_words < 70 * n_words"),
    Rule(5, "short_words", "word_chars < 2 * n_words"),
    Rule(6, "long_words", "word_chars > 15 * n_words"),
    Rule(7, "garbled", "100 * n_garbled_words > 10 * n_words"),
    Rule(8, "bullet_list", "n_lines >= 3 AND 100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "teasers", "n_lines >= 3 AND 100 * n_ellipsis_lines > 50 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """The rules a document must pass. Publish any change as a new version."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def violations(self) -> Column:
        """Return ``failed_rules`` masked to the rules this policy enforces."""
        return col("failed_rules").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.violations() == 0


BASE_POLICY = Policy("v1", RULES[:2])
CURRENT_POLICY = Policy("v2", RULES[:10])


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the ``MEASUREMENTS`` of each full ``text`` and the ``failed_rules`` bitmask.

    Runs in a single pass with no shuffle. Null or empty text gets 0 for every measurement and fails
    ``too_short``. Duplicate rows are preserved, empty input returns no rows, and existing columns
    with the same names are overwritten. A rule passes if its predicate evaluates to null.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    failure_bits = (
        when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    )
    measured_df = with_text_columns(docs, _measure_texts, schema)
    return measured_df.withColumn(
        "failed_rules", sum(failure_bits, lit(0).cast("bigint"))
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy_version`` using only the stored bitmask."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": lit(policy.version)}
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count the documents failing each rule and measure the effect of toggling only that rule.

    ``docs_changed`` and ``words_changed`` count what would be recovered by disabling an
    ``enforced`` rule, or dropped by enabling an unenforced one. An empty ledger returns no rows.
    """
    rule_masks = [
        struct(
            lit(rule.name).alias("rule"),
            lit(1 << rule.bit).cast("bigint").alias("mask"),
        )
        for rule in rules
    ]
    mask = col("mask")
    fails_rule = col("failed_rules").bitwiseAND(mask) != 0
    is_sole_failure = fails_rule & (
        policy.violations().bitwiseAND(bitwise_not(mask)) == 0
    )
    return (
        _aggregate_by_failed_rules(ledger)
        .select("*", inline(array(*rule_masks)))
        .groupBy("rule", (mask.bitwiseAND(policy.mask) != 0).alias("enforced"))
        .agg(
            _sum_if(fails_rule, "docs").alias("docs_failing"),
            _sum_if(is_sole_failure, "docs").alias("docs_changed"),
            _sum_if(is_sole_failure, "words").alias("words_changed"),
        )
    )


def compare_policies(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count ``docs`` and ``words`` by outcome under each policy (``kept_before``, ``kept_after``)."""
    outcomes = old_policy.keeps().alias("kept_before"), new_policy.keeps().alias(
        "kept_after"
    )
    totals = (F.sum(name).alias(name) for name in ("docs", "words"))
    return _aggregate_by_failed_rules(ledger).groupBy(*outcomes).agg(*totals)


def _aggregate_by_failed_rules(ledger: DataFrame) -> DataFrame:
    totals = count("*").alias("docs"), F.sum("n_words").alias("words")
    return ledger.groupBy("failed_rules").agg(*totals)


def _sum_if(condition: Column, col_name: str) -> Column:
    return F.sum(when(condition, col(col_name)).otherwise(0))


def _measure_texts(texts: pa.Array) -> Columns:
    words = split_words(texts)
    vocabulary = words.vocabulary
    return {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(vocabulary)),
        "n_symbols": words.totals(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_repeat_words": _count_repeated_words(words),
        "n_letter_words": words.totals(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_garbled_words": words.totals(
            pc.match_substring_regex(vocabulary, r"[\p{Cc}\x{FFFD}]")
        ),
        **_measure_lines(texts),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text.

    A repeated trigram must start with a repeated bigram, so candidates are pruned by bigram first.
    """
    row_ids = element_row_indices(words.counts)
    codes = words.codes
    radix = len(words.vocabulary)
    starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    ngram_ids = row_ids[starts] * radix + codes[starts]
    for offset in (1, 2):
        ngram_keys = ngram_ids * radix + codes[starts + offset]
        _, ngram_ids, counts = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(row_ids[is_covered], minlength=len(words.counts))


def _measure_lines(texts: pa.Array) -> Columns:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    row_ids = np.asarray(pc.list_parent_indices(line_lists))
    trimmed = pc.ascii_trim_whitespace(lines)

    def count_lines(mask: np.ndarray | pa.Array) -> np.ndarray:
        return np.bincount(row_ids[np.asarray(mask)], minlength=len(texts))

    is_nonblank = np.asarray(pc.binary_length(trimmed)) > 0
    line_keys = row_ids * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = is_nonblank.copy()
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return {
        "n_lines": count_lines(is_nonblank),
        "n_dup_lines": count_lines(is_duplicate),
        "n_bullet_lines": count_lines(
            pc.match_substring_regex(trimmed, "^([•‣▪●◦]|[-*] )")
        ),
        "n_ellipsis_lines": count_lines(
            pc.or_(pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…"))
        ),
    }
