"""Allow or block URLs by host and path rules, using a sort-merge range join in plain Spark SQL.

With its labels reversed, a host is a prefix of all its subdomains, and keys sharing a prefix form a
contiguous interval in sort order. These intervals are either nested or disjoint, so a sweep over
the sorted keys can track the active rules on a stack. The first sweep matches each host to the rule
hosts that cover it, and the second finds the longest matching rule path for each of those.

Neither URLs nor rules need to fit in memory. Only distinct keys are swept, in range partitions of
similar size, so a skewed host (say, a third of all URLs or rules) is spread across many tasks.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    explode,
    from_json,
    get,
    last,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    when,
)

from sheetmart.llm.tasks import settle, shuffle_partitions, text_or_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_PUSH, _LOOK, _POP = 1, 0, -1
# This byte never occurs in UTF-8, so it sorts after anything that can follow a prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_RANGES_PER_TASK = 8
_MAX_RANGES = 2**16
_BOUNDARY_CHARS = 200


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence; ties
    go to the longer host, then to the blocking rule. A null path matches every path, and rules
    with no host or an unknown verdict are ignored.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Each input row, including
    long or duplicate ones, yields one output row. Existing columns of the same name are replaced.
    """
    url = text_or_empty("url")
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    parsed = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    )
    host_paths = settle(parsed.select("host", "path").distinct())
    matches = settle(
        _resolve_matching_rules(host_paths, settle(_with_rule_keys(rules)))
    )
    join_condition = (parsed["host"] == matches["host"]) & (
        parsed["path"] == matches["path"]
    )
    verdict = coalesce(matches["verdict"], lit(default)).alias("verdict")
    return parsed.join(matches, join_condition, "left").select(
        parsed["*"], "rule", verdict
    )


def _host_key(host: Column) -> Column:
    """Reverse a host's labels: ``www.example.com`` becomes ``com.example.www.``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key() -> Column:
    return concat("ruled_host", lit("/"), "path")


def _with_rule_keys(rules: DataFrame) -> DataFrame:
    """Deduplicate the valid rules and add their host and path join keys."""
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        translate("host", ascii_uppercase, ascii_lowercase).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return (
        valid_rules.groupBy("host", "path")
        .agg(verdict.alias("verdict"))
        .withColumn("ruled_host", _host_key(col("host")))
        .withColumns({"ruled_path": _path_key(), "rule": concat("host", "path")})
        .drop("host", "path")
    )


def _resolve_matching_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each matched ``host`` and ``path`` pair."""
    hosts = settle(host_paths.select("host").distinct()).withColumn(
        "key", _host_key(col("host"))
    )
    rule_hosts = rules.select(col("ruled_host").alias("prefix")).distinct()
    host_matches = prefix_join(hosts, rule_hosts).select(
        "host", col("prefix").alias("ruled_host")
    )

    probes = settle(
        host_paths.join(settle(host_matches), "host").withColumn("key", _path_key())
    )
    rule_paths = rules.select(col("ruled_path").alias("prefix"), "rule", "verdict")
    path_matches = prefix_join(probes, rule_paths, longest_only=True)
    precedence = struct(length("rule"), length("ruled_host"))
    return (
        path_matches.groupBy("host", "path")
        .agg(max_by(struct("rule", "verdict"), precedence).alias("winner"))
        .select("host", "path", "winner.*")
    )


def prefix_join(
    probes: DataFrame, prefixes: DataFrame, longest_only: bool = False
) -> DataFrame:
    """Join ``probes`` to ``prefixes`` where ``key`` starts with ``prefix``, which must be unique.

    In every range partition that its interval overlaps, a prefix is pushed at the interval's start
    and popped at its end. The running sum of these events gives the stack height, and each stack
    level holds the entry most recently pushed at that height.
    """
    get_range_id = _build_range_partitioner(
        probes.select("key").union(prefixes.select("prefix"))
    )
    position = col("key").cast("binary")
    lower_bound = col("prefix").cast("binary")
    upper_bound = concat(lower_bound, lit(_UPPER_BOUND_SENTINEL))
    lookup_events = probes.withColumns(
        {"range": get_range_id(position), "position": position, "step": lit(_LOOK)}
    )
    stack_events = prefixes.select(
        explode(sequence(get_range_id(lower_bound), get_range_id(upper_bound))).alias(
            "range"
        ),
        create_map(lit(_PUSH), lower_bound, lit(_POP), upper_bound).alias("moves"),
        struct("*").alias("entry"),
    ).select("range", "entry", explode("moves").alias("step", "position"))

    def cumulative_window(*partition_cols: str) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy("position", desc("step"))
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    step, height = col("step"), col("height")
    lowest_level = height if longest_only else when(step == _LOOK, 1).otherwise(height)
    return (
        lookup_events.unionByName(stack_events, allowMissingColumns=True)
        .withColumn("height", F.sum(step).over(cumulative_window("range")))
        .filter((step != _POP) & (height > 0))
        .withColumn("level", explode(sequence(lowest_level, height)))
        .withColumn(
            "entry",
            last("entry", ignorenulls=True).over(cumulative_window("range", "level")),
        )
        .filter(step == _LOOK)
        .select(*probes.columns, "entry.*")
    )


def _build_range_partitioner(keys: DataFrame) -> Callable[[Column], Column]:
    """Return a function that finds a key's range by binary search over sampled boundaries.

    The boundaries affect only load balancing, not the result.
    """
    n_ranges = min(
        _RANGES_PER_TASK * shuffle_partitions(keys.sparkSession), _MAX_RANGES
    )
    sample = keys.sample(min(1.0, n_ranges / max(keys.count(), 1)), seed=0).limit(
        2 * n_ranges
    )
    splits = sorted(
        {key for (key,) in sample.select(left("key", lit(_BOUNDARY_CHARS))).collect()}
    )
    boundaries = from_json(lit(json.dumps(splits)), "array<string>").cast(
        "array<binary>"
    )
    strides = lit([2**power for power in range(len(splits).bit_length(), -1, -1)])

    def get_range_id(position: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(boundaries, index + stride - 1) <= position
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return get_range_id
