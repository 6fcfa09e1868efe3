"""Data quality checks that return the mart's constraint violations, since Parquet enforces none."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
)

from sheetmart.execution import materialize, union_all
from sheetmart.functions.bitsets import id_bits, id_word
from sheetmart.operators.keys import get_lookup_table
from sheetmart.schema import DIMENSIONS, FACTS, GRAIN, Dimension, Star, Table


class Rule(NamedTuple):
    """A row-level constraint. ``is_broken`` and ``detail`` are SQL expressions."""

    column: str
    violation: str
    is_broken: str
    detail: str = "NULL"

    @property
    def name(self) -> str:
        return f"{self.column} {self.violation}"


# These rules need the columns added by ``_join_dimension_ids``. Null foreign keys pass.
_FOREIGN_KEY_RULES = [
    Rule(name, "unknown", f"{name} IS NOT NULL AND member_{name} IS NULL", name)
    for name in GRAIN
]


def _build_column_rules(table: Table) -> list[Rule]:
    rules = []
    for field in table.fields:
        if field.required:
            rules.append(Rule(field.name, "missing", f"{field.name} IS NULL"))
        if field.max_length:
            length = f"length({field.name})"
            rules.append(
                Rule(field.name, "too_long", f"{length} > {field.max_length}", length)
            )
    return rules


def _join_dimension_ids(facts: DataFrame, star: Star) -> DataFrame:
    for dimension in DIMENSIONS:
        id_col = dimension.id
        # Deduplicate the ids so the join can't fan out the facts. Joining on an aggregate instead
        # of the grouping key keeps both sides plain shuffles, so skewed partitions can be split.
        grouped_ids = get_lookup_table(star, dimension).groupBy(id_col)
        member_ids = grouped_ids.agg(F.max(id_col).alias(f"member_{id_col}")).drop(
            id_col
        )
        facts = facts.join(member_ids, expr(f"{id_col} = member_{id_col}"), "left")
    return facts


def _explode_violations(
    df: DataFrame, rules: Sequence[Rule], detail_col: str
) -> DataFrame:
    """Return one row per violation, adding ``column_name``, ``violation`` and a detail column."""
    stack_args = ", ".join(
        f"{rule.is_broken}, '{rule.column}', '{rule.violation}', bigint({rule.detail})"
        for rule in rules
    )
    return (
        df.filter(" OR ".join(rule.is_broken for rule in rules))
        .selectExpr(
            "*",
            f"stack({len(rules)}, {stack_args}) AS (is_broken, column_name, violation, {detail_col})",
        )
        .filter("is_broken")
    )


def build_pending_star(pending_facts: DataFrame, pending_members: DataFrame) -> Star:
    """Build a star schema that routes pending rows to their target tables."""

    def get_pending_rows(table: Table) -> DataFrame:
        if table is FACTS:
            return pending_facts
        return pending_members.filter(col("dim_name") == table.name)

    return Star(get_pending_rows)


def find_column_violations(
    df: DataFrame, table: Table, id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per not-null or max-length violation, identified by ``id_cols``."""
    return _explode_violations(df, _build_column_rules(table), "text_length").select(
        lit(table.name).alias("table_name"),
        *id_cols,
        "column_name",
        "violation",
        col("text_length").cast("int"),
    )


def find_foreign_key_violations(
    facts: DataFrame, star: Star, id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per fact and unmatched foreign key, identified by ``id_cols``."""
    violations = _explode_violations(
        _join_dimension_ids(facts, star), _FOREIGN_KEY_RULES, "missing_id"
    )
    return violations.select(*id_cols, "column_name", "missing_id")


def find_duplicate_keys(stored: Star, pending: Star) -> DataFrame:
    """Return the duplicate ids and natural keys in the union of stored and pending rows."""

    def unpivot_keys(table: Table) -> DataFrame:
        key_cols = [table.id, table.key] if isinstance(table, Dimension) else [table.id]
        combined_df = union_all(
            star[table].selectExpr(*key_cols, f"{star is stored} AS is_stored")
            for star in (stored, pending)
        )
        stack_args = ", ".join(f"'{name}', string({name})" for name in key_cols)
        return (
            _find_duplicate_id_candidates(combined_df)
            if table is FACTS
            else combined_df
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"stack({len(key_cols)}, {stack_args}) AS (column_name, key_value)",
            "is_stored",
        )

    return (
        union_all(map(unpivot_keys, (*DIMENSIONS, FACTS)))
        .filter("key_value IS NOT NULL")
        .groupBy("table_name", "column_name", "key_value")
        .agg(
            count_if("is_stored").alias("stored_rows"),
            count_if(~col("is_stored")).alias("pending_rows"),
        )
        .filter("stored_rows + pending_rows > 1")
    )


def _count_duplicate_ids() -> Column:
    """Return an aggregate of row count minus distinct ids for a bitset word of 64 fact ids."""
    return (count(FACTS.id) - bit_count(id_bits(FACTS.id))).alias("surplus")


def _find_duplicate_id_candidates(facts: DataFrame) -> DataFrame:
    """Return the facts whose bitset word has a duplicate id. Only these need a per-id count."""
    duplicate_counts = facts.groupBy(id_word(FACTS.id).alias("word")).agg(
        _count_duplicate_ids()
    )
    candidate_words = materialize(duplicate_counts.filter("surplus > 0"))
    return facts.join(
        candidate_words, id_word(FACTS.id) == candidate_words["word"], "left_semi"
    )


def with_fact_violations(pending_facts: DataFrame, star: Star) -> DataFrame:
    """Add ``faults``, an array of the constraints each pending fact violates (empty if valid)."""
    ids = pending_facts.select(FACTS.id).unionByName(star[FACTS].select(FACTS.id))
    id_counts = (
        _find_duplicate_id_candidates(ids)
        .groupBy(FACTS.id)
        .agg(count("*").alias("id_uses"))
    )
    joined_df = _join_dimension_ids(pending_facts, star).join(
        materialize(id_counts.filter("id_uses > 1")), FACTS.id, "left"
    )
    rules = [
        *_build_column_rules(FACTS),
        *_FOREIGN_KEY_RULES,
        Rule(FACTS.id, "duplicate", "id_uses > 1"),
    ]
    checks_sql = ", ".join(
        f"if({rule.is_broken}, '{rule.name}', NULL)" for rule in rules
    )
    return joined_df.select(
        *pending_facts.columns, expr(f"array_compact(array({checks_sql})) AS faults")
    )


def audit_constraints(star: Star, table: Table) -> DataFrame:
    """Count the ``violations`` of each of a table's constraints in a single scan."""
    rules = _build_column_rules(table) + (_FOREIGN_KEY_RULES if table is FACTS else [])
    count_exprs = {
        (rule.column, rule.violation): f"count_if({rule.is_broken})" for rule in rules
    }
    df = star[table]
    if isinstance(table, Dimension):
        for name in (table.id, table.key):
            count_exprs[name, "duplicate"] = f"count({name}) - count(DISTINCT {name})"
    else:
        word_aggs = [
            expr(f"{sql} AS count_{i}") for i, sql in enumerate(count_exprs.values())
        ]
        df = (
            _join_dimension_ids(df, star)
            .groupBy(id_word(table.id))
            .agg(_count_duplicate_ids(), *word_aggs)
        )
        count_exprs = {
            constraint: f"sum(count_{i})" for i, constraint in enumerate(count_exprs)
        }
        count_exprs[table.id, "duplicate"] = "sum(surplus)"
    stack_args = ", ".join(
        f"'{column}', '{violation}', coalesce(counts[{i}], 0)"
        for i, (column, violation) in enumerate(count_exprs)
    )
    return df.selectExpr(
        f"array({', '.join(count_exprs.values())}) AS counts"
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"stack({len(count_exprs)}, {stack_args}) AS (column_name, violation, violations)",
    )


def find_grain_violations(facts: DataFrame) -> DataFrame:
    """Return value statistics for each (month, group, service, metric) with multiple facts."""
    return (
        facts.groupBy(*GRAIN)
        .agg(
            count("*").alias("facts"),
            count_if(isnull("valor")).alias("null_facts"),
            count_distinct("valor").alias("distinct_values"),
            F.min("valor").alias("min_valor"),
            F.max("valor").alias("max_valor"),
        )
        .filter(col("facts") > 1)
    )
