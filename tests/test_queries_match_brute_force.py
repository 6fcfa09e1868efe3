"""Compare document-parsing queries with a pure Python reference implementation."""

from __future__ import annotations

from collections import defaultdict
from sheetmart.plans import loads, streams
from sheetmart.plans.variation_sql import VARIATION_REPORT
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.datasets import make_star_tables, write_tables


def test_workbooks_to_mart(spark, data_dir):
    facts = loads.workbooks_to_mart(spark, data_dir).toArrow()
    assert_same_rows(
        facts.drop_columns("id_fato"), brute_force.compute_expected_facts(data_dir)
    )
    assert sorted(facts["id_fato"].to_pylist()) == list(range(1, len(facts) + 1))


def test_workbooks_to_report(spark, data_dir, tmp_path):
    reference_dir = write_tables(
        tmp_path, make_star_tables(brute_force.compute_expected_facts(data_dir))
    )
    assert_same_rows(
        loads.workbooks_to_report(spark, data_dir),
        run_sql(VARIATION_REPORT, reference_dir),
    )


def test_stream_workbook_ingest(spark, data_dir):
    expected = [
        (
            file["file_id"],
            row,
            column,
            brute_force.parse_month(header),
            group,
            file["service"],
        )
        + (metric, brute_force.value_at(file["grid"], row, column))
        for file in brute_force.readable_files(data_dir)
        for header, column in brute_force.month_columns(file["grid"]).items()
        for row, group, metric in brute_force.data_rows(file["grid"])
    ]
    assert_same_rows(streams.stream_workbook_ingest(spark, data_dir), expected)


def test_stream_new_catalog_links(spark, data_dir):
    records_by_link = defaultdict(list)
    for resource in brute_force.parse_resources(data_dir):
        record = (
            resource["fetched_at"],
            resource["page_id"],
            resource["index"],
            resource["title"],
        )
        records_by_link[resource["site"], resource["href"]].append(record)
    expected = [
        (
            *link,
            min(records)[3],
            min(records)[0],
            max(records)[0],
            len({page_id for _, page_id, _, _ in records}),
        )
        for link, records in records_by_link.items()
    ]
    assert_same_rows(streams.stream_new_catalog_links(spark, data_dir), expected)
