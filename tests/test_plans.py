"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

from barbook.plans import report, sequence


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_stays_in_the_jvm_and_reads_only_its_columns(spark, sf001):
    plan = _plan(report.daily_report(spark, sf001))
    assert not re.search(r"Python|ArrowEval|MapInPandas|FlatMapGroupsInPandas", plan)
    assert "HashAggregate" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("Mnemonic", "SecurityDesc", "NumberOfTrades", "source_key"):
        assert unused not in scan
    assert "IsNotNull(ISIN)" in scan


def test_day_scan_pushes_the_folder_prefix(spark, sf001):
    plan = _plan(report.scan_day(spark, sf001))
    assert "StringStartsWith(source_key,2022-12-31/)" in plan


def test_global_positions_never_gather_table_rows_in_one_partition(spark, sf001):
    df = sequence.series_positions(spark, sf001)
    plan = _plan(df)
    # Only the per-partition count table (one row per partition) is ordered as a whole.
    for match in re.finditer(r"Exchange SinglePartition", plan):
        tail = plan[match.end() : match.end() + 400]
        assert "_pos_part" in tail
