"""Pairwise correlations between metrics within each service.

Value pairs are never exploded into rows. Each task reduces a batch of metric vectors to partial
moments per metric pair, which Spark then merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, least, lit, sqrt, when

from sheetmart.execution import map_batches, materialize
from sheetmart.models.matrices import dense, matrix_rows
from sheetmart.operators.panel import compute_means
from sheetmart.schema import GRAIN

_VECTOR_KEYS = ["id_servico", "id_grupo", "id_tempo"]
_PAIR_KEYS = ["id_servico", "id_metrica_a", "id_metrica_b"]
_MOMENT_COLUMNS = [
    "mean_a",
    "mean_b",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
    "aa",
    "bb",
    "ab",
]
# Relative floating-point error between equal means computed from different numbers of facts.
_ROUNDING_TOLERANCE = 1e-15


def compute_correlations(facts: DataFrame) -> DataFrame:
    """Compute Pearson's r per service and metric pair, from monthly means of groups with both.

    The correlation is null if either metric is constant, including when there is only one sample.
    """
    means = compute_means(
        facts.filter(isnotnull("valor")), GRAIN, together=_VECTOR_KEYS
    )
    vectors = matrix_rows(means, _VECTOR_KEYS, "id_metrica", "group_mean")
    schema = [f"{name} bigint" for name in (*_PAIR_KEYS, "n")] + [
        f"{name} double" for name in _MOMENT_COLUMNS
    ]
    partial_moments = materialize(
        map_batches(vectors, _compute_pair_moments, ", ".join(schema))
    )

    n = col("n")
    pooled_means = partial_moments.groupBy(*_PAIR_KEYS).agg(
        *(
            (F.sum(n * col(f"mean_{side}")) / F.sum(n)).alias(f"centre_{side}")
            for side in "ab"
        )
    )

    def co_moment(x: str, y: str) -> Column:
        offset_product = expr(f"(mean_{x} - centre_{x}) * (mean_{y} - centre_{y})")
        return F.sum(col(x + y) + n * offset_product)

    def has_variance(side: str) -> Column:
        max_value = F.max(f"max_{side}")
        return max_value - F.min(f"min_{side}") > _ROUNDING_TOLERANCE * F.abs(max_value)

    r = co_moment("a", "b") / sqrt(co_moment("a", "a") * co_moment("b", "b"))
    correlation = when(
        has_variance("a") & has_variance("b"), least(greatest(r, lit(-1)), lit(1))
    )
    by_pair = partial_moments.join(pooled_means, _PAIR_KEYS).groupBy(*_PAIR_KEYS)
    return by_pair.agg(F.sum(n).alias("pairs"), correlation.alias("correlation"))


def _compute_pair_moments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    metrics, matrix = dense(batch)
    services = batch["id_servico"].to_numpy()
    rows = []
    for service in np.unique(services):
        values = np.ascontiguousarray(matrix[services == service].T)
        valid_mask = ~np.isnan(values)
        for a, b in combinations(range(len(metrics)), 2):
            paired = values[[a, b]].compress(valid_mask[a] & valid_mask[b], axis=1)
            if paired.size:
                mean = paired.mean(axis=1)
                centred = paired - mean[:, None]
                (aa, ab), (_, bb) = centred @ centred.T
                extrema = (*paired.min(axis=1), *paired.max(axis=1))
                key = (service, metrics[a], metrics[b])
                rows.append((*key, paired.shape[1], *mean, *extrema, aa, bb, ab))
    if rows:
        yield pa.record_batch(
            list(map(list, zip(*rows))), [*_PAIR_KEYS, "n", *_MOMENT_COLUMNS]
        )
