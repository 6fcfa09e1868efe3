"""Tests for the code paths and physical plans required by large or skewed inputs."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand, when

from sheetmart import execution
from sheetmart.models import succession
from sheetmart.operators import components, keys, members, restatements
from sheetmart.plans import (
    loads,
    revisions_sql,
)
from sheetmart.schema import FACTS, GROUPS
from sheetmart.sources.filesystem import FileSystem
from sheetmart.sources.tables import read_star, read_table, table_path
from tests.comparing import assert_same_rows, run_sql
from tests.datasets import (
    REPORT_METRIC,
    make_observation,
    make_star_tables,
    write_tables,
)

FACT_SCAN_PATTERN = r"FileScan parquet.*fato_indicador\.parquet"
# Above this many shuffle partitions, Spark sorts each task's rows in memory instead of streaming them.
STREAMED_WIDTH = 200


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


@pytest.fixture
def cramped(spark, monkeypatch):
    """Return a session with broadcast joins disabled and skew thresholds low enough for test data."""
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "files.maxPartitionBytes": "1m",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


def test_find_unused_members_scans_fact_table_once(spark, sample_dir, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_final_plan(df))
        return execution.materialize(df)

    monkeypatch.setattr(members, "materialize", capture_plan_and_materialize)
    plans.append(
        get_final_plan(members.find_unused_members(read_star(spark, sample_dir)))
    )
    assert len(re.findall(FACT_SCAN_PATTERN, "\n".join(plans))) == 1


def make_skewed_df(session, key_column: str) -> DataFrame:
    key = when(col("id") % 3 == 0, 1).otherwise(col("id") % 500 + 1)
    return session.range(30_000, numPartitions=8).withColumn(key_column, key)


def test_hot_key_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    cramped, tmp_path
):
    tables = make_star_tables(
        [("2019-01", f"G{n}", "SCM", REPORT_METRIC, 1) for n in range(500)]
    )
    star = read_star(cramped, write_tables(tmp_path, tables))
    joined_df = keys.with_natural_keys(
        make_skewed_df(cramped, GROUPS.id), star, [GROUPS]
    )
    assert "skew=true" in get_final_plan(joined_df)


def test_high_degree_node_uses_skew_join(cramped):
    edges = make_skewed_df(cramped, "node").selectExpr("node", "id AS other")
    assert "skew=true" in get_final_plan(components._with_min_neighbour(edges))


@pytest.mark.parametrize("broadcast_limit", [execution.MAX_BROADCAST_BYTES, 0])
def test_duplicate_rows_get_sequential_ids_regardless_of_file_splits(
    cramped, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", broadcast_limit)
    cramped.conf.set("parquet.block.size", "2048")
    cramped.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    df = make_skewed_df(cramped, "value").drop("id")
    numbered_df, count = keys.assign_sequential_ids(df, FACTS.id, after=2**40)
    assert count == 30_000
    assert sorted(row.id_fato - 2**40 for row in numbered_df.collect()) == list(
        range(1, 30_001)
    )
    assert ("hashpartitioning" in get_final_plan(numbered_df)) == (broadcast_limit == 0)


def test_sequential_ids_are_stable_across_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    unordered_df = spark.range(5000, numPartitions=4).sortWithinPartitions(rand())
    numbered_df, count = keys.assign_sequential_ids(
        unordered_df.mapInArrow(fail_first_attempt, "id long"), FACTS.id
    )
    numbered_df.mapInArrow(fail_first_attempt, numbered_df.schema).write.parquet(
        f"{tmp_path}/facts"
    )
    written_df = spark.read.parquet(f"{tmp_path}/facts")
    assert count == written_df.select("id").distinct().count() == 5000
    assert_same_rows(written_df, numbered_df)


def test_value_history_matches_reference_when_hot_key_is_split(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for obs_id in range(1500):
        group = f"G{rng.randrange(99)}" if obs_id % 2 else "HOT"
        observation = make_observation(obs_id, group, rng.choice([1, 1, None]))
        reported_at = datetime(2019, 2, 1) + timedelta(
            seconds=rng.randrange(0, 20_000, 20)
        )
        rows.append((*observation[:2], reported_at, *observation[3:]))
    data_dir = write_tables(tmp_path, {"staged_observations": rows + rows[:99]})
    observations = read_table(spark, data_dir, "staged_observations")
    history = restatements.build_value_history(observations, max_reports=100)
    assert "minute" in get_final_plan(history)
    assert_same_rows(history, run_sql(revisions_sql.RESTATEMENT_HISTORY, data_dir))


def test_scratch_dirs_use_shared_root_and_only_scoped_dirs_are_removed(spark, tmp_path):
    outer_dir = Path(execution.create_scratch_dir(spark, "test"))
    with execution.scratch_scope(spark):
        scoped_dirs = execution.run_concurrently(
            spark, lambda name: execution.create_scratch_dir(spark, name), "ab"
        )
        assert all(Path(folder).is_dir() for folder in scoped_dirs)
    FileSystem(spark, str(tmp_path)).remove_temporary_folder(str(tmp_path))
    assert outer_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert (
        outer_dir.exists()
        and tmp_path.exists()
        and not any(Path(f).exists() for f in scoped_dirs)
    )


def test_shared_root_fallback_requires_local_mode_and_does_not_set_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="local[2]", **{"getCheckpointDir.return_value": None}
    )
    assert execution._get_shared_root(session) == execution._get_shared_root(session)
    session.sparkContext.setCheckpointDir.assert_not_called()
    session.sparkContext.master = "local-cluster[2,1,1024]"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution._get_shared_root(session)


@pytest.fixture
def panel_tasks(spark, awkward_dir, monkeypatch) -> int:
    """Patch the task size so the edge-case facts need more tasks than cores; return the task count."""
    num_tasks = spark.sparkContext.defaultParallelism + 9
    size_bytes = Path(table_path(awkward_dir, FACTS.name)).stat().st_size
    monkeypatch.setattr(execution, "_HELD_BYTES", size_bytes / (num_tasks - 0.5))
    return num_tasks


def get_group_shuffle_partition_counts(plan: str) -> set[int]:
    """Return the partition counts of shuffles keyed on the group ID."""
    return set(
        map(int, re.findall(r"hashpartitioning\([^)]*id_grupo[^)]*, (\d+)\)", plan))
    )


def test_candidate_search_shuffles_signatures_once_and_finds_nearest_levels(cramped):
    levels = {1: 5.0, 2: 4.8, 3: 4.9, 4: 5.1, 5: 5.2}
    profiles = cramped.createDataFrame(
        [
            (
                group,
                "stopped" if group == 1 else "renamed",
                level,
                1,
                1,
                9,
                False,
                1.0,
                2.0,
            )
            for group, level in levels.items()
        ],
        "id_grupo long, kind string, level double, id_metrica long, id_servico long, "
        "handover int, is_decoy boolean, noise double, spread double",
    )
    candidates = succession._find_candidate_pairs(profiles)
    shuffles = re.findall(
        r"Exchange hashpartitioning.*(trial|signature)", get_final_plan(candidates)
    )
    assert shuffles == ["signature"]
    assert_same_rows(candidates, [(False, 9, 1, 3), (False, 9, 1, 4)])


def test_only_series_with_multiple_spellings_are_merged(spark):
    adjusted = spark.createDataFrame(
        [(1, 1, group, 9, 1.0, 10.0 * group) for group in (1, 2, 3)],
        "id_metrica long, id_servico long, id_grupo long, month_no int, size double, level double",
    )
    spellings = spark.createDataFrame([(1, 2), (2, 2)], "id_grupo long, latest_id long")
    merged = succession._merge_into_latest_spelling(adjusted, spellings)
    assert_same_rows(merged, [(1, 1, 2, 9, 1.0, 15.0)])


@pytest.fixture
def many_panel_tasks(awkward_dir, monkeypatch) -> int:
    """Patch the task size so the edge-case facts need over STREAMED_WIDTH tasks; return the task count."""
    num_tasks = STREAMED_WIDTH + 1
    size_bytes = Path(table_path(awkward_dir, FACTS.name)).stat().st_size
    monkeypatch.setattr(execution, "_HELD_BYTES", size_bytes / (num_tasks - 0.5))
    return num_tasks


def get_scan_partition_counts(plan: str) -> set[int]:
    """Return the partition counts of the shuffles that follow the fact scan."""
    return set(
        map(int, re.findall(r"hashpartitioning\([^)]*_split#\d+, (\d+)\)", plan))
    )


@pytest.mark.parametrize(
    ("tasks", "receivers"),
    [(17, 17), (200, 200), (201, 200), (1600, 200), (1601, 1601)],
)
def test_scan_fanout_is_capped_only_while_partitions_stay_small(
    spark, tasks, receivers
):
    assert execution.choose_scan_fanout(spark, tasks) == receivers
