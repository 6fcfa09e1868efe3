"""Validate estimates and models against brute-force results, held-out data or injected effects."""

from __future__ import annotations

import math
import random
import re
import unicodedata
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, when

from sheetmart.models import correlation
from sheetmart.models.succession import find_succession_links
from sheetmart.operators.aliases import cluster_aliases
from sheetmart.operators.components import connected_components
from sheetmart.schema import FACTS, GROUPS, Star
from sheetmart.sources.tables import read_star
from tests.comparing import assert_same_rows, run_sql
from tests.datasets import (
    REPORT_METRIC,
    make_df,
    month_label,
    make_star,
    make_star_tables,
    write_tables,
)


def valued_facts(data_dir: str) -> pd.DataFrame:
    sql = """
        SELECT * REPLACE (valor::VARCHAR::DOUBLE AS valor)
        FROM fato_indicador JOIN dim_tempo USING (id_tempo) WHERE valor IS NOT NULL
    """
    return run_sql(sql, data_dir).to_pandas()


def one_edit_apart(a: str, b: str) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def brute_force_clusters(names: dict[int, str]) -> list[tuple]:
    normalized = {
        group_id: re.sub("[^A-Z0-9]", "", unicodedata.normalize("NFD", name).upper())
        for group_id, name in names.items()
    }
    clusters = {group_id: {group_id} for group_id in names}
    for (id_a, a), (id_b, b) in combinations(normalized.items(), 2):
        if (a and a == b) or (min(len(a), len(b)) >= 8 and one_edit_apart(a, b)):
            merged = clusters[id_a] | clusters[id_b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (n, names[n], min(cluster), len(cluster)) for n, cluster in clusters.items()
    ]


def test_cluster_aliases_matches_brute_force_on_near_duplicate_names(spark):
    rng = random.Random(1)
    spellings = {"".join(rng.choices("aÁbB", k=rng.randint(7, 13))) for _ in range(250)}
    names = dict(
        zip(rng.sample(range(-999, 999), 260), [*sorted(spellings), "", "...", "?"])
    )
    groups = make_df(spark, GROUPS.name, list(names.items()))
    assert_same_rows(cluster_aliases(groups), brute_force_clusters(names))


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2500)),
        (7, 7),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    expected = [(n, 0) for n in range(1, 1000)] + [
        (n, 2000) for n in [*range(2001, 2500), 5000]
    ]
    assert_same_rows(components, expected)


def test_correlations_handle_constant_and_large_values(spark):
    facts = [
        (month_label(n), "OI", "SCM", metric, value)
        for n in range(1, 6)
        for metric, value in [
            ("huge", 10**12 + n),
            ("falling", -2 * n),
            *[("constant", 0.1)] * n,
        ]
    ]
    assert_same_rows(
        correlation.compute_correlations(make_star(spark, facts)[FACTS]),
        [(1, 1, 2, 5, -1.0), (1, 1, 3, 5, None), (1, 2, 3, 5, None)],
    )


def generate_seasonal_value(
    rng: random.Random, level: float, trend: float, month: int
) -> float:
    """Generate a value with yearly seasonality, a linear trend and 2% noise."""
    seasonality = 0.1 * math.sin(month * math.pi / 6)
    return round(
        level * (1 + seasonality) * (1 + trend * month) * rng.gauss(1, 0.02), 4
    )


def test_links_injected_successions_and_ignores_unrelated_exits(spark, tmp_path):
    rng = random.Random(4)
    facts, expected = [], []

    def random_name() -> str:
        return "".join(rng.choices("BCDFGHJKLMNPQRSTVZ", k=12))

    def random_levels() -> dict[tuple[str, str], float]:
        size = rng.lognormvariate(8, 1)
        volumes = {
            m: size * rng.lognormvariate(0, 0.7)
            for m in ("contracts", "calls", "credits")
        }
        return {
            (service, metric): level * rng.uniform(0.8, 1.2)
            for service in ("SCM", "SMP")
            for metric, level in {**volumes, REPORT_METRIC: rng.uniform(60, 80)}.items()
        }

    def add_facts(name: str, levels: dict, months: range) -> None:
        facts.extend(
            (
                month_label(month),
                name,
                *series,
                generate_seasonal_value(rng, level, 0, month),
            )
            for series, level in levels.items()
            for month in months
        )

    for case in range(90):
        name, successor, levels, handover = (
            random_name(),
            random_name(),
            random_levels(),
            20 + case % 5,
        )
        before = range(handover)
        after = range(handover, 48)
        add_facts(name, levels, before)
        if case < 8:
            add_facts(successor, levels, after[case % 3 :])
            expected.append((name, successor, "renamed"))
        elif case < 12:
            successor_levels = {
                series: level * rng.uniform(0.9, 1.1)
                for series, level in levels.items()
            }
            add_facts(successor, successor_levels, before)
            add_facts(
                successor,
                {
                    s: successor_levels[s] + levels[s] * (s[1] != REPORT_METRIC)
                    for s in successor_levels
                },
                after,
            )
            expected.append((name, successor, "merged"))
        elif case < 14:
            add_facts(name.title()[:-1], levels, after)
            expected.append((name, name.title()[:-1], "respelled"))
        elif case < 40:
            add_facts(successor, random_levels(), range(rng.randrange(8, 30), 48))
        else:
            add_facts(name, levels, after)

    links = find_succession_links(
        read_star(spark, write_tables(tmp_path, make_star_tables(facts)))
    )

    assert_same_rows(links.select("predecessor", "successor", "kind"), expected)
    assert links.agg(F.min("confidence")).first()[0] > 0.8


def test_links_sample_groups_renamed_mid_series(spark, sample_dir):
    star = read_star(spark, sample_dir)
    facts = valued_facts(sample_dir)
    month_counts = facts.groupby("id_grupo").ano_mes.nunique()
    renamed_ids = month_counts[month_counts >= 56].index.tolist()[::3]
    later_months = facts[facts.ano_mes >= "2017-08"].id_tempo.unique().tolist()
    is_renamed = col("id_grupo").isin(renamed_ids)
    is_later = col("id_tempo").isin(later_months)
    new_id = -col("id_grupo")
    modified_tables = {
        FACTS: star[FACTS].withColumn(
            "id_grupo", when(is_renamed & is_later, new_id).otherwise(col("id_grupo"))
        ),
        GROUPS: star[GROUPS].union(
            star[GROUPS].where(is_renamed).select(new_id, md5("nome"))
        ),
    }

    links = find_succession_links(
        Star(lambda table: modified_tables.get(table, star[table]))
    )

    detected_links = links.where("kind <> 'respelled'").collect()
    assert all(link.successor_id == -link.predecessor_id for link in detected_links)
    assert len(detected_links) >= 0.7 * len(renamed_ids)
