"""Entity resolution for the group dimension: cluster spelling variants of a company name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    sequence,
    size,
    substr,
)

from sheetmart.execution import materialize, spread
from sheetmart.functions.labels import normalize_name
from sheetmart.operators.components import connected_components
from sheetmart.schema import FACTS, GROUPS, Star

_TYPICAL_PATTERNS_PER_NAME = 40


def cluster_aliases(groups: DataFrame, min_length: int = 8) -> DataFrame:
    """Add ``cluster_id``, the minimum ``id_grupo`` in a member's cluster, and ``cluster_size``.

    Members are linked if their normalized names are equal and non-empty, or have at least
    ``min_length`` characters and an edit distance of 1. Clusters are the connected components.
    """
    members = groups.withColumn("folded", normalize_name("nome"))
    spellings = materialize(
        members.filter(col("folded") != "")
        .groupBy("folded")
        .agg(F.min("id_grupo").alias("node"))
    )
    components = connected_components(_find_one_edit_links(spellings, min_length))
    spelling_clusters = spellings.join(components, "node", "left")
    clustered = materialize(
        members.join(spelling_clusters, "folded", "left").select(
            "id_grupo",
            "nome",
            coalesce("component", "node", "id_grupo").alias("cluster_id"),
        )
    )
    sizes = clustered.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return clustered.join(materialize(sizes), "cluster_id").select(
        "id_grupo", "nome", "cluster_id", "cluster_size"
    )


def with_aliases_merged(star: Star) -> Star:
    """Return the star schema with each fact remapped to its alias cluster's canonical group."""
    clusters = cluster_aliases(star[GROUPS]).select("id_grupo", "cluster_id")
    aliases = materialize(clusters.filter("id_grupo <> cluster_id"))
    joined = star[FACTS].join(aliases, "id_grupo", "left")
    facts = joined.withColumn("id_grupo", coalesce("cluster_id", "id_grupo"))
    return Star(
        lambda table: facts.select(*FACTS.columns) if table is FACTS else star[table]
    )


def _find_one_edit_links(spellings: DataFrame, min_length: int) -> DataFrame:
    """Return edges connecting all spellings at edit distance 1, without pairwise comparison.

    Each spelling generates patterns by replacing one character with a wildcard or inserting one.
    Two spellings are one edit apart if and only if they share a pattern. At most 37 spellings can
    share one (one per letter or digit, plus one with the character omitted), and linking each to
    the minimum node connects them all.
    """
    name, prefix_len = col("folded"), col("kept")
    insertion, substitution = (
        concat(left(name, prefix_len), lit("?"), substr(name, prefix_len + offset))
        for offset in (1, 2)
    )
    return (
        spread(
            spellings.filter(length(name) >= min_length),
            growth=_TYPICAL_PATTERNS_PER_NAME,
        )
        .withColumn("kept", explode(sequence(lit(0), length(name))))
        .withColumn("pattern", explode(array(insertion, substitution)))
        .groupBy("pattern")
        .agg(collect_set("node").alias("nodes"))
        .filter(size("nodes") > 1)
        .select(explode("nodes").alias("source"), array_min("nodes").alias("target"))
    )
