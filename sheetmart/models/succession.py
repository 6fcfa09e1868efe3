"""Link groups that stop reporting to their successors.

There are three kinds of link:

``respelled``
    An alias of the same name continues reporting. Comparing levels gives the probability that it
    is the same company.
``renamed``
    A new group starts around the handover month, with the same series at the same levels.
``merged``
    Around the handover month, an existing group's series shift up by the predecessor's last levels.

The last two use record linkage. Each departure (a group that stops reporting) and each gain (new
series or upward level shifts) has a profile of levels. Profiles are blocked by locality-sensitive
hashing (LSH), which avoids an all-pairs comparison. Within a block, each departure and its nearest
gains form candidate pairs, which are scored by a likelihood ratio. Profiles can also match by
chance, so a decoy search with impossible dates estimates the false discovery rate, from which each
link's ``confidence`` is derived.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asinh,
    avg,
    bit_xor,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    isnotnull,
    last,
    least,
    lit,
    percentile_approx,
    pmod,
    reverse,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sheetmart.execution import broadcast_if_small, materialize, union_all
from sheetmart.functions.months import to_month_index, from_month_index
from sheetmart.functions.numbers import array_median
from sheetmart.models.breaks import SERIES, level_shifts, market_adjusted
from sheetmart.operators.aliases import cluster_aliases
from sheetmart.schema import GROUPS, Star

# A group counts as stopped after this many months without a report.
INACTIVE_MONTHS = 3
# Allowed lags, in months, between a group's last report and its successor's gain.
HANDOVER_DELAYS = (0, 1, 2, 3)

_LEVEL_MONTHS = 6
_DECOY_LEAD_MONTHS = 9
_SIGNATURE_TRIALS = 16
_SIGNATURES_PER_TASK = 1_000_000
_MIN_NOISE = 0.01
# Probability that a series in a true match is missing on one side, or at an unrelated level.
_MISMATCH = 0.1
# Bin width for levels in the nearest-neighbour search, as a fraction of their noise.
_NEARNESS_STEP = 1 / 16
# Prior odds that two nearly identical names refer to the same company.
_RESPELLING_ODDS = 20

# A profile describes one group around a ``handover`` month, in either the real or decoy search.
_SEARCH_KEYS = ["is_decoy", "handover"]
_PROFILE_KEYS = [*_SEARCH_KEYS, "id_grupo", "kind"]


def find_succession_links(star: Star) -> DataFrame:
    """Return the most likely successor, if any, of each stopped group, with its confidence.

    ``evidence`` is the model's log odds, based on ``shared_series`` series. ``confidence`` is the
    estimated fraction of true links among those with at least as much evidence. For a respelling,
    it is the log odds converted to a probability.
    """
    adjusted = market_adjusted(star)
    series = materialize(_compute_series_endpoints(adjusted))
    has_stopped = (
        col("group_last") <= series.agg(F.max("last")).scalar() - INACTIVE_MONTHS
    )
    stopped = series.filter(has_stopped)

    spellings = materialize(_find_latest_spellings(series, star[GROUPS]))
    merged = materialize(_merge_into_latest_spelling(adjusted, spellings))
    companies = adjusted.join(spellings, "id_grupo", "anti").unionByName(merged)
    company_endpoints = series.join(spellings, "id_grupo", "anti").unionByName(
        _compute_series_endpoints(merged)
    )
    gains = _find_gains(materialize(company_endpoints), level_shifts(companies))
    scales = broadcast_if_small(materialize(_estimate_metric_scales(series)))
    profiles = materialize(
        union_all([_find_departures(stopped), gains]).join(scales, "id_metrica")
    )
    candidates = _find_candidate_pairs(profiles).join(
        spellings.toDF("predecessor_id", "successor_id"),
        ["predecessor_id", "successor_id"],
        "anti",
    )
    level_links = _with_confidence(
        materialize(_find_mutual_best_matches(candidates, profiles))
    )
    name_links = _find_respellings(
        series, stopped.join(scales, "id_metrica"), spellings
    )
    links = union_all([name_links, level_links])

    rank_window = Window.partitionBy("predecessor_id").orderBy(
        desc("confidence"), desc("kind")
    )
    best_links = links.withColumn("rank", row_number().over(rank_window)).filter(
        "rank = 1"
    )
    for role in ("predecessor", "successor"):
        names = star[GROUPS].selectExpr(f"id_grupo AS {role}_id", f"nome AS {role}")
        best_links = best_links.join(names, f"{role}_id")
    return best_links.select(
        "predecessor_id",
        "predecessor",
        from_month_index(col("handover")).alias("last_month"),
        "successor_id",
        "successor",
        "kind",
        "shared_series",
        "evidence",
        "confidence",
    )


def _compute_series_endpoints(adjusted: DataFrame) -> DataFrame:
    """Compute the first and last month of each series and its group, and its levels at both ends.

    Levels are on the ``asinh`` scale, which is logarithmic but allows zero and negative values.
    """
    levels_by_month = sort_array(collect_list(struct("month_no", "level")))["level"]
    reversed_levels = reverse("levels")
    group_window = Window.partitionBy("id_grupo")

    def median_level(levels: Column, skip: int = 0) -> Column:
        return asinh(array_median(F.slice(levels, skip + 1, _LEVEL_MONTHS)))

    return (
        adjusted.groupBy(*SERIES)
        .agg(
            F.min("month_no").alias("first"),
            F.max("month_no").alias("last"),
            levels_by_month.alias("levels"),
        )
        .withColumns(
            {
                "opening": median_level(col("levels")),
                "closing": median_level(reversed_levels),
                "prior": median_level(reversed_levels, skip=_LEVEL_MONTHS),
            }
        )
        .drop("levels")
        .withColumns(
            {
                "group_first": F.min("first").over(group_window),
                "group_last": F.max("last").over(group_window),
            }
        )
    )


def _find_latest_spellings(series: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each ``id_grupo`` that has aliases to ``latest_id``, the alias that reported last."""
    clusters = (
        cluster_aliases(groups)
        .filter("cluster_size > 1")
        .select("id_grupo", "cluster_id")
    )
    latest_id = F.max(struct("group_last", "group_first", "id_grupo"))[
        "id_grupo"
    ].alias("latest_id")
    latest_per_cluster = (
        series.join(clusters, "id_grupo").groupBy("cluster_id").agg(latest_id)
    )
    return clusters.join(latest_per_cluster, "cluster_id").select(
        "id_grupo", "latest_id"
    )


def _merge_into_latest_spelling(adjusted: DataFrame, spellings: DataFrame) -> DataFrame:
    """Merge the series of a company's aliases, so that a successor is counted only once."""
    remapped = adjusted.join(spellings, "id_grupo").withColumn(
        "id_grupo", col("latest_id")
    )
    return (
        remapped.groupBy(*SERIES, "month_no")
        .agg(F.max("size").alias("size"), avg("level").alias("level"))
        .withColumn("size", F.max("size").over(Window.partitionBy(*SERIES)))
    )


def _estimate_metric_scales(series: DataFrame) -> DataFrame:
    """Estimate each metric's within-series noise and between-series mean and standard deviation."""
    # For Gaussian noise, the median absolute value is 0.67 standard deviations.
    drift_stddev = percentile_approx(F.abs(col("closing") - col("prior")), 0.5) / 0.67
    return series.groupBy("id_metrica").agg(
        greatest(drift_stddev, lit(_MIN_NOISE)).alias("noise"),
        avg("closing").alias("centre"),
        greatest(stddev_pop("closing"), lit(_MIN_NOISE)).alias("spread"),
    )


def _find_departures(stopped: DataFrame) -> DataFrame:
    return stopped.filter(col("last") > col("group_last") - _LEVEL_MONTHS).select(
        *SERIES,
        lit("stopped").alias("kind"),
        col("group_last").alias("handover"),
        col("closing").alias("level"),
        explode(lit([False, True])).alias("is_decoy"),
    )


def _find_gains(series: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return new series and upward level shifts, repeated for each possible handover month."""
    is_new_group = col("first") <= col("group_first") + max(HANDOVER_DELAYS)
    new_series = series.filter(
        col("first") > series.agg(F.min("first")).scalar()
    ).select(
        *SERIES,
        when(is_new_group, "renamed").otherwise("merged").alias("kind"),
        col("first").alias("month_no"),
        col("opening").alias("level"),
    )
    upward_shifts = shifts.filter(col("shift") > 0).select(
        *SERIES,
        lit("merged").alias("kind"),
        to_month_index("ano_mes").alias("month_no"),
        asinh("shift").alias("level"),
        (1 / col("score")).alias("error"),
    )
    decoy_offset = col("is_decoy").cast("int") * _DECOY_LEAD_MONTHS
    return (
        union_all([new_series, upward_shifts])
        .withColumn("is_decoy", explode(lit([False, True])))
        .withColumn("delay", explode(lit(list(HANDOVER_DELAYS))))
        .withColumn("handover", col("month_no") - col("delay") + decoy_offset)
        .drop("month_no", "delay")
    )


def _find_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Pair each departure with the nearest gains below and above it in each of its LSH blocks.

    Each trial quantizes the levels on a randomly offset grid and orders a profile's series
    randomly, favouring the most discriminative. Every prefix of that order is hashed to a
    signature. Profiles that share a signature are sorted by their level in the prefix's last
    series, so a hot signature costs no more per profile than any other.

    Rows are partitioned by profile before being exploded into trials. After that, only the narrow
    signature rows are shuffled, once, into enough partitions to be sorted in memory.
    """
    parallelism = profiles.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, ceil(profiles.count() * _SIGNATURE_TRIALS / _SIGNATURES_PER_TASK)
    )
    grid_offset, priority = (
        pmod(xxhash64("trial", "id_metrica", "id_servico", lit(seed)), lit(1024)) / 1024
        for seed in range(2)
    )
    cell_width = col("noise") * F.pow(2, 2 + col("trial") % 4)
    cell_hash = xxhash64(
        "id_metrica", "id_servico", floor(col("level") / cell_width + grid_offset)
    )
    prefix_window = Window.partitionBy(*_PROFILE_KEYS, "trial").orderBy(
        desc(priority * col("spread"))
    )
    hashed_profiles = (
        profiles.repartition(num_partitions, *_PROFILE_KEYS)
        .withColumn("trial", explode(lit(list(range(_SIGNATURE_TRIALS)))))
        .withColumn(
            "signature",
            xxhash64(*_SEARCH_KEYS, "trial", bit_xor(cell_hash).over(prefix_window)),
        )
        .withColumn("step", floor(col("level") / col("noise") / _NEARNESS_STEP))
    )
    is_departure = col("kind") == "stopped"
    signatures = hashed_profiles.select(
        "signature",
        "step",
        "id_grupo",
        *(when(is_departure, col(key)).alias(key) for key in _SEARCH_KEYS),
    )
    # Break ties between gains in the same bin differently for each signature. Departures sort
    # directly after the selected gain.
    partitioned = signatures.repartition(num_partitions, "signature").withColumns(
        {"departs": isnotnull("is_decoy"), "draw": xxhash64("signature", "id_grupo")}
    )
    neighbour_windows = (
        Window.partitionBy("signature")
        .orderBy(sort_order("step"), "departs", desc("draw"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for sort_order in (asc, desc)
    )
    nearest_gain = last(when(~col("departs"), col("id_grupo")), ignorenulls=True)
    return (
        partitioned.withColumn(
            "nearest", array(*(nearest_gain.over(w) for w in neighbour_windows))
        )
        .filter("departs")
        .withColumn("successor_id", explode("nearest"))
        .select(*_SEARCH_KEYS, col("id_grupo").alias("predecessor_id"), "successor_id")
        .filter("predecessor_id <> successor_id")
        .distinct()
    )


def _level_log_odds(sigma: Column) -> Column:
    """Sum the log odds that each ``level`` continues ``left_level`` rather than being unrelated."""
    residual = (col("level") - col("left_level")) / sigma
    capped_z_score = least(F.abs(col("level") - col("centre")) / col("spread"), lit(2))
    likelihood_ratio = (
        col("spread") / sigma * exp((capped_z_score**2 - residual**2) / 2)
    )
    return F.sum(F.log(_MISMATCH + (1 - _MISMATCH) * likelihood_ratio))


def _find_mutual_best_matches(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score the candidate pairs and return the mutual best matches with positive log odds."""
    with_size = profiles.withColumn(
        "size", count("*").over(Window.partitionBy(*_PROFILE_KEYS))
    )
    departures = with_size.filter("kind = 'stopped'").selectExpr(
        *_SEARCH_KEYS,
        "id_grupo AS predecessor_id",
        "id_metrica",
        "id_servico",
        "level AS left_level",
        "size AS left_size",
    )
    gains = with_size.filter("kind <> 'stopped'").withColumnRenamed(
        "id_grupo", "successor_id"
    )
    successor_counts = gains.groupBy(*_SEARCH_KEYS).agg(
        count_distinct("successor_id").alias("rivals")
    )

    shared_count = count("*")
    # Mergers don't shift rate metrics, so only renames are penalized for missing predecessor series.
    missing_count = when(
        col("kind") == "renamed", col("left_size") - shared_count
    ).otherwise(0)
    evidence = (
        _level_log_odds(hypot("noise", zeroifnull("error")))
        + (missing_count + col("size") - shared_count) * log(_MISMATCH)
        - F.log("rivals")
    )
    scored = (
        candidates.join(departures, [*_SEARCH_KEYS, "predecessor_id"])
        .join(gains, [*_SEARCH_KEYS, "successor_id", "id_metrica", "id_servico"])
        .join(successor_counts, _SEARCH_KEYS)
        .groupBy(
            *_SEARCH_KEYS,
            "predecessor_id",
            "successor_id",
            "kind",
            "left_size",
            "size",
            "rivals",
        )
        .agg(shared_count.alias("shared_series"), evidence.alias("evidence"))
        .filter("evidence > 0")
    )
    # A group can acquire several others over time, but has only one former name.
    merger_month = when(col("kind") == "merged", col("handover"))
    for partition_keys in (["predecessor_id"], ["successor_id", merger_month]):
        rank_window = Window.partitionBy("is_decoy", *partition_keys).orderBy(
            desc("evidence"), "predecessor_id", "successor_id"
        )
        scored = scored.withColumn("rank", row_number().over(rank_window)).filter(
            "rank = 1"
        )
    return scored.drop("left_size", "size", "rivals", "rank")


def _with_confidence(matches: DataFrame) -> DataFrame:
    """Return non-decoy matches with ``confidence`` = 1 - q-value (minimum false discovery rate)."""
    binned = matches.withColumn("grade", floor("evidence"))
    desc_window = Window.orderBy(desc("grade"))
    asc_window = Window.orderBy("grade")
    decoy_count, real_count = (
        F.sum(count_if(col("is_decoy") == flag)) for flag in (True, False)
    )
    fdr = try_divide(decoy_count.over(desc_window) + 1, real_count.over(desc_window))
    bin_confidence = (
        binned.groupBy("grade")
        .agg(least(fdr, lit(1.0)).alias("false_share"))
        .select(
            "grade", (1 - F.min("false_share").over(asc_window)).alias("confidence")
        )
    )
    return (
        binned.filter(~col("is_decoy"))
        .join(bin_confidence, "grade")
        .drop("grade", "is_decoy")
    )


def _find_respellings(
    series: DataFrame, stopped: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Link stopped groups to an alias that kept reporting, scored by comparing their levels."""
    last_months = series.selectExpr(
        "id_grupo AS latest_id", "group_last AS successor_last"
    ).distinct()
    successor_series = series.select(
        col("id_grupo").alias("latest_id"),
        "id_metrica",
        "id_servico",
        struct("first", "opening").alias("next"),
    )
    # Compare aliases that report concurrently by their opening levels, the rest at the handover.
    is_concurrent = col("next.first") - col("first") < col("last") - col("next.first")
    left_level = when(is_concurrent, col("opening")).otherwise(col("closing"))
    evidence = log(_RESPELLING_ODDS) + zeroifnull(_level_log_odds(col("noise")))
    return (
        stopped.join(spellings, "id_grupo")
        .join(last_months, "latest_id")
        .filter("successor_last > group_last")
        .join(successor_series, ["latest_id", "id_metrica", "id_servico"], "left")
        .withColumns({"left_level": left_level, "level": col("next.opening")})
        .groupBy(
            col("id_grupo").alias("predecessor_id"),
            col("latest_id").alias("successor_id"),
            col("group_last").alias("handover"),
        )
        .agg(count("level").alias("shared_series"), evidence.alias("evidence"))
        .withColumns(
            {"kind": lit("respelled"), "confidence": expr("1 / (1 + exp(-evidence))")}
        )
    )
