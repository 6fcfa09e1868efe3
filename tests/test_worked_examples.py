"""Small test cases for the transform stage and the report, with hand-computed expected results."""

from __future__ import annotations

from dataclasses import replace

import pytest
from sheetmart.operators import sheets, variation
from sheetmart.operators.panel import compute_group_means
from sheetmart.operators.sheet_audit import compute_padding_effect
from sheetmart.plans.revisions import site_scorecard
from sheetmart.settings import DEFAULTS
from tests.comparing import assert_same_rows
from tests.datasets import (
    REPORT_METRIC,
    make_df,
    number,
    make_observation,
    make_star,
    write_tables,
)
from tests.workbooks import row, workbook

REPORT_GROUP_COLUMNS = {group: group.lower() for group in DEFAULTS.report_groups}


def make_two_file_sheet_rows(spark, second_service: str):
    def make_sheet_row(
        file: str, service: str, index: int, month: str, group: str, value: str
    ):
        return (
            file,
            service,
            index,
            ["G", "M", month],
            [False] * 3,
            [group, REPORT_METRIC, value],
        )

    rows = [
        make_sheet_row("2018.ods", "SCM", 9, "2018-12", "CLARO", "80"),
        make_sheet_row("2018.ods", "SCM", 10, "2018-12", "OI", "40"),
        make_sheet_row("2019.ods", second_service, 9, "2019-01", "CLARO", "90"),
    ]
    return make_df(spark, "sheet_rows", rows)


@pytest.mark.parametrize(("service", "facts", "nulls"), [("SCM", 6, 3), ("SMP", 3, 0)])
def test_files_are_padded_only_within_their_service(spark, service, facts, nulls):
    observations = sheets.transform(
        make_two_file_sheet_rows(spark, service)
    ).observations.toArrow()
    assert (len(observations), observations["valor"].null_count) == (facts, nulls)


def test_padding_creates_change_gap_for_unreported_month(spark):
    january_df = (
        compute_padding_effect(make_two_file_sheet_rows(spark, "SCM"))
        .filter("ano_mes = '2019-01'")
        .drop("ano_mes")
    )
    assert_same_rows(january_df, [("CLARO", -37.5, -37.5), ("OI", -50.0, None)])


def test_transform_output_is_empty_when_all_services_are_skipped(spark):
    rows = [
        (
            "a.ods",
            "SCM",
            9,
            ["G", "M", "Total"],
            [False] * 3,
            ["OI", REPORT_METRIC, "1"],
        ),
        (
            "b.ods",
            "SMP",
            9,
            ["G", "M", "2019-01"],
            [False] * 3,
            [None, REPORT_METRIC, "1"],
        ),
    ]
    result = sheets.transform(make_df(spark, "sheet_rows", rows))
    assert (result.size, result.skipped_services) == (0, ["SCM", "SMP"])
    assert result.observations.isEmpty() and result.members.isEmpty()


def test_unpivots_generic_wide_table(spark):
    wide_df = spark.createDataFrame(
        [("OI ", "Rate", 1.5, 9.0)], ["a.b", "M", "2019/03", "Total"]
    )
    observations = sheets.unpivot(sheets.from_wide_table(wide_df, "SMP"))
    assert_same_rows(
        observations.select("ano_mes", "grupo_economico", "servico_sigla", "valor"),
        [("2019-03", "OI", "SMP", number(1.5))],
    )


def test_change_gap_is_zero_for_single_group(spark):
    facts = [
        (f"2019-0{month}", "OI", "SCM", REPORT_METRIC, month * 7)
        for month in range(1, 5)
    ]
    gaps = variation.compute_change_gaps(
        compute_group_means(make_star(spark, facts), REPORT_METRIC)
    )
    assert {gap for (gap,) in gaps.select("gap").collect()} == {0.0}


def test_scorecard_counts_values_with_multiple_versions_as_restated(spark, tmp_path):
    reports_by_site = {
        "there and back": [(1, 1), (2, 2), (3, 1)],
        "nulled": [(1, 1), (2, None)],
        "confirmed": [(1, 1), (2, 1)],
        "overruled at once": [(1, 1), (1, 2)],
    }
    reports = [
        (site, *report)
        for site, site_reports in reports_by_site.items()
        for report in site_reports
    ]
    rows = [
        make_observation(n, "OI", v, site=site, day=day)
        for n, (site, day, v) in enumerate(reports)
    ]
    scores = site_scorecard(
        spark, write_tables(tmp_path, {"staged_observations": rows})
    )
    assert_same_rows(
        scores.select("site", "restated_figures"), zip(reports_by_site, [1, 1, 0, 0])
    )
