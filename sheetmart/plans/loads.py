"""Load queries. Each load runs on a scratch copy of the mart and reads its result back."""

from __future__ import annotations

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from sheetmart.execution import union_all
from sheetmart.mart import batches, incremental
from sheetmart.mart.loading import add_members, full_load
from sheetmart.mart.refresh import refresh
from sheetmart.operators.keys import with_dimension_ids, with_natural_keys
from sheetmart.operators.members import (
    MEMBER_KEY,
    get_incoming_members,
    get_stored_members,
)
from sheetmart.plans.trials import (
    create_empty_mart,
    in_catalog,
    read_normalized_report,
    clone_mart,
)
from sheetmart.schema import FACTS, GRAIN, GROUPS, LABELS, MONTHS, SERVICES, Star
from sheetmart.sources.tables import read_star, read_table

log = logging.getLogger(__name__)


def workbooks_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart from the sites' raw workbooks and return its facts."""
    mart = clone_mart(spark, data_dir)
    refresh(mart, read_table(spark, data_dir, "workbook_files"))
    return mart.labelled_facts()


def workbooks_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load: create an empty mart, load the workbooks and read the report view."""
    with in_catalog(create_empty_mart(spark)) as mart:
        refresh(mart, read_table(spark, data_dir, "workbook_files"))
        return read_normalized_report(mart)


def load_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the staged observations and return the mart's facts."""
    mart = clone_mart(spark, data_dir)
    full_load(mart, read_table(spark, data_dir, "staged_observations"))
    return mart.labelled_facts()


def upsert_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged members and return all members. ``stored_id`` is null for new ones."""
    mart = clone_mart(spark, data_dir)
    before = get_stored_members(mart.star()).select(
        *MEMBER_KEY, col("member_id").alias("stored_id")
    )
    add_members(
        mart, get_incoming_members(read_table(spark, data_dir, "staged_observations"))
    )
    after = get_stored_members(mart.star()).join(before, MEMBER_KEY, "left")
    return after.select(
        *MEMBER_KEY, "member_id", "stored_id", "ano", "mes", "service_name"
    )


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate keys of the staged observations and flag unmatched rows as orphans."""
    observations = read_table(spark, data_dir, "staged_observations")
    resolved = with_dimension_ids(observations, read_star(spark, data_dir))
    if orphan_count := resolved.filter("is_orphan").count():
        log.warning(
            "%d observations have a label that the mart doesn't know", orphan_count
        )
    return resolved.select("obs_id", *GRAIN, "valor", "is_orphan")


class _SimulatedLoadError(Exception):
    """Raised to simulate a failure during a load."""


def _simulate_load_failure(_: DataFrame) -> None:
    raise _SimulatedLoadError


def reload_mart_with_restart(
    spark: SparkSession, data_dir: str, second_load_from: str = "2020-04-01"
) -> DataFrame:
    """Simulate failure recovery and return the visible fact counts per group across three loads.

    The first load processes the observations reported before ``second_load_from``. The second
    processes the rest, fails after writing its fact files but before publishing, and is retried.
    The third has empty input. The mart is reopened at every step to simulate a restart.
    """
    observations = read_table(spark, data_dir, "staged_observations")
    in_first_load = col("reported_at") < lit(second_load_from).cast("timestamp_ntz")
    mart = clone_mart(spark, data_dir)
    initial = mart.star()

    full_load(mart.reopened(), observations.filter(in_first_load))
    after_first = mart.reopened().star()
    with suppress(_SimulatedLoadError):
        full_load(
            mart.reopened(),
            observations.filter(~in_first_load),
            before_publish=_simulate_load_failure,
        )
    after_failure = mart.reopened().star()
    full_load(mart.reopened(), observations.filter(~in_first_load))
    full_load(mart.reopened(), observations.filter(lit(False)))
    final = mart.reopened().star()

    snapshots = {
        "facts_first": after_first,
        "facts_stopped": after_failure,
        "facts_final": final,
    }
    added_by = (
        when(isnotnull("stored_id"), 0).when(isnotnull("first_id"), 1).otherwise(2)
    )
    return (
        final[GROUPS]
        .join(initial[GROUPS].withColumnRenamed(GROUPS.id, "stored_id"), "nome", "left")
        .join(
            after_first[GROUPS].withColumnRenamed(GROUPS.id, "first_id"), "nome", "left"
        )
        .join(_count_facts_per_group(snapshots), GROUPS.id, "left")
        .select("nome", GROUPS.id, "stored_id", added_by.alias("added_by"), *snapshots)
        .fillna(0, list(snapshots))
    )


def _count_facts_per_group(stars: dict[str, Star]) -> DataFrame:
    facts = union_all(
        star[FACTS].withColumn("star", lit(name)) for name, star in stars.items()
    )
    return facts.groupBy(GROUPS.id).agg(
        *(count_if(col("star") == n).alias(n) for n in stars)
    )


def append_valid_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid fact batches and return each batch's validation result and loaded row count."""
    pending = read_table(spark, data_dir, "pending_facts")
    mart = clone_mart(spark, data_dir)
    initial_folder_count = len(mart.folders(FACTS.name))
    batches.append_batches(mart, pending)
    appended = mart.read_folders(
        mart.folders(FACTS.name)[initial_folder_count:], FACTS.ddl
    )
    loaded_counts = (
        pending.join(appended, FACTS.id, "left_semi").groupBy("batch_id").count()
    )
    batch_results = batches.batch_log(mart).join(loaded_counts, "batch_id", "left")
    return batch_results.withColumn("loaded_rows", zeroifnull("count")).drop("count")


def replace_month_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staged (month, service) slices and summarize every slice before and after."""
    mart = clone_mart(spark, data_dir)
    stored_facts = mart.star()[FACTS]
    last_stored_id = mart.last_fact_id()
    incremental.replace_slices(mart, read_table(spark, data_dir, "staged_observations"))

    star = mart.star()
    slice_keys = [MONTHS.id, SERVICES.id]
    before = stored_facts.groupBy(*slice_keys).agg(count("*").alias("facts_before"))
    after = (
        star[FACTS]
        .groupBy(*slice_keys)
        .agg(
            (F.max(FACTS.id) <= last_stored_id).alias("untouched"),
            count("*").alias("facts"),
            count_if(isnull("valor")).alias("null_facts"),
            F.sum("valor").alias("valor_sum"),
        )
    )
    outcome = when(col("untouched"), "kept").when(col("facts_before") > 0, "replaced")
    return with_natural_keys(
        after.join(before, slice_keys, "left"), star, [MONTHS, SERVICES]
    ).select(
        MONTHS.label,
        SERVICES.label,
        outcome.otherwise("added").alias("outcome"),
        zeroifnull("facts_before").alias("facts_before"),
        "facts",
        "null_facts",
        "valor_sum",
    )


def merge_restated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each site's latest values and return all facts with their merge outcome."""
    mart = clone_mart(spark, data_dir)
    last_stored_id = mart.last_fact_id()
    incremental.merge_restatements(
        mart, read_table(spark, data_dir, "staged_observations")
    )

    star = mart.star()
    is_unchanged = col(FACTS.id) <= last_stored_id
    unchanged = star[FACTS].filter(is_unchanged)
    upserted = star[FACTS].filter(~is_unchanged)
    updated_keys = incremental.updated_grains(mart)
    facts = union_all(
        [
            unchanged.withColumns({"kept_id": col(FACTS.id), "outcome": lit("kept")}),
            upserted.join(
                updated_keys.withColumn("outcome", lit("updated")), GRAIN, "left"
            ),
        ]
    ).fillna("inserted", ["outcome"])
    return with_natural_keys(facts, star).select(
        FACTS.id, "kept_id", *LABELS, "valor", "outcome"
    )
